"""Incremental maintenance of the cleaned tables as deliveries arrive.

Four tables, each safe to rerun after a stop:

``ClaimFileLoader``
    Appends newly delivered claim files to a cleaned claims table and quarantines their
    invalid rows. Every run writes its rows under a fresh ``load_id`` partition and then commits
    by appending the run's file names to a load log; readers only see rows of committed loads.
    A run stopped before its commit leaves an uncommitted partition that no reader sees, and the
    rerun loads those files again under a new id, so no file is ever counted twice. A wrong delivery can be
    withdrawn: its files are listed as withdrawn, readers no longer see their rows, and they can be loaded again.

``RevertStatusTable``
    One row per kept claim with ``reverted`` and ``first_revert``. Each batch of claims and
    reverts is merged by ``claim_id`` with an idempotent merge (logical or, minimum, "claim
    seen"), so a revert that arrives before its claim waits in the table until the claim comes,
    and replaying a batch after a stop changes nothing. Batches append deltas; a periodic
    compaction folds them into a new base.

``ClaimHistory``
    Every claim's versions as corrected claims are sent again, each with the time span in which it held. What
    was delivered is merged by claim and file time, so batches may come in any order and more than once.

``PharmacyDimension``
    Adds the (npi, chain) pairs of new pharmacy files that the dimension lacks (null chains
    compare equal); nothing is deleted and a rerun of a batch adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxrecon.functions import timestamp_instant
from rxrecon.operators import cleaning, reconcile


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# What identifies one load of one delivered file.
LOADED_FILE = ["load_id", "file_name", "file_time"]


class ClaimFileLoader:
    """A cleaned claims table fed file by file, with a quarantine and a load log.

    Each load validates its rows once and writes them, annotated with the rule each invalid row
    breaks, under a fresh ``load_id``; the cleaned table and the quarantine are the valid and the
    rejected rows of committed loads.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        base = table_dir.rstrip("/")
        self.rows_path = f"{base}/rows"
        self.log_path = f"{base}/loaded_files"
        self.withdrawn_path = f"{base}/withdrawn_files"

    def loaded_files(self) -> DataFrame | None:
        """(file_name, file_time, load_id) of committed loads that were not withdrawn, or None before the first commit."""
        log, withdrawn = (_read_or_none(self.spark, path) for path in (self.log_path, self.withdrawn_path))
        return log if log is None or withdrawn is None else log.join(withdrawn, LOADED_FILE, "left_anti")

    def changes(self) -> DataFrame | None:
        """(change_id, file_name, file_time, load_id): each file's loads and withdrawals since the table began."""
        log, withdrawn = (_read_or_none(self.spark, path) for path in (self.log_path, self.withdrawn_path))
        if log is None:
            return None
        loads = log.select(F.col("load_id").alias("change_id"), *LOADED_FILE)
        return loads if withdrawn is None else loads.unionByName(withdrawn)

    def withdraw(self, files: Column) -> str | None:
        """Take the loaded files for which ``files``, a condition on file_name and file_time, holds out of the table.

        Returns the withdrawal's change id, or None if no loaded file meets the condition. Withdrawn files count as not
        loaded, so ``load`` accepts them again.
        """
        loaded = self.loaded_files()
        chosen = None if loaded is None else loaded.where(files)
        if chosen is None or chosen.isEmpty():
            return None
        change_id = uuid.uuid4().hex
        chosen.select(F.lit(change_id).alias("change_id"), *LOADED_FILE).coalesce(1).write.mode("append").parquet(self.withdrawn_path)
        return change_id

    def load(self, deliveries: DataFrame, commit: bool = True) -> str | None:
        """Load the files of ``deliveries`` (raw claim rows) that no committed run has loaded.

        A delivery is a file name with its landing time, so a file that is sent again is loaded again.

        Returns the run's load id, or None when there was nothing new. ``commit=False`` stops
        after writing the rows, as a crash before the log write would.
        """
        log = self.loaded_files()
        new_rows = deliveries if log is None else deliveries.join(log.select("file_name", "file_time").distinct(), ["file_name", "file_time"], "left_anti")
        new_files = new_rows.select("file_name", "file_time").distinct()
        if new_files.limit(1).count() == 0:
            return None
        load_id = uuid.uuid4().hex
        annotated = cleaning.annotate_claims(new_rows.select(*deliveries.columns)).withColumn("load_id", F.lit(load_id))
        annotated.write.mode("append").partitionBy("load_id").parquet(self.rows_path, compression="zstd")
        if commit:
            new_files.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(self.log_path)
        return load_id

    def _committed_rows(self, files: DataFrame | None = None) -> DataFrame | None:
        """The stored rows of ``files`` (load_id, file_name, file_time), by default of all that are loaded."""
        files = self.loaded_files() if files is None else files
        rows = _read_or_none(self.spark, self.rows_path)
        if files is None or rows is None:
            return None
        return rows.join(files.select(*LOADED_FILE).distinct(), LOADED_FILE, "left_semi").drop("load_id")

    def table(self, files: DataFrame | None = None) -> DataFrame | None:
        """The committed cleaned claims with their file_name; with ``files``, those of these loads, also withdrawn ones."""
        rows = self._committed_rows(files)
        if rows is None:
            return None
        return rows.filter(F.col("reason").isNull()).select(
            F.col("id").alias("claim_id"),
            "ndc",
            "npi",
            F.col("_quantity").alias("quantity"),
            F.col("_price").alias("price"),
            (F.col("_price") / F.col("_quantity")).alias("unit_price"),
            F.col("_timestamp").alias("timestamp"),
            "file_name",
        )

    def quarantine(self) -> DataFrame | None:
        """The committed rejected rows, unchanged, with their reason."""
        rows = self._committed_rows()
        if rows is None:
            return None
        raw = [c for c in rows.columns if not c.startswith("_") and c != "reason"]
        return rows.filter(F.col("reason").isNotNull()).select(*raw, "reason")


class MergedTable:
    """A table that batches are merged into; ``_reduce`` says how rows with the same key become one.

    Each batch writes only its own contributions, reduced to one row per key, as a delta
    (``deltas/v=N``); the table is the base snapshot merged with the deltas after it. Every
    ``compact_every`` batches the merge is written as a new base (``base/v=N``). A batch counts
    once its row (version, base version) is appended to the ``commits`` table, so a stop before
    that leaves the previous state current and the rerun overwrites its own delta. ``_reduce`` gives the
    same result in any order and however often a row is repeated, so replaying a batch
    changes nothing either. A batch therefore costs work in proportion to the batch, not to the
    whole table.
    """

    def __init__(self, spark: SparkSession, table_dir: str, compact_every: int = 8):
        self.spark = spark
        self.base = table_dir.rstrip("/")
        self.commits_path = f"{self.base}/commits"
        self.compact_every = compact_every

    def _delta(self, version: int) -> str:
        return f"{self.base}/deltas/v={version:06d}"

    def _snapshot(self, version: int) -> str:
        return f"{self.base}/base/v={version:06d}"

    def _committed(self) -> tuple[int, int]:
        """(last committed version, its base version), (0, 0) before the first merge."""
        commits = _read_or_none(self.spark, self.commits_path)
        if commits is None:
            return 0, 0
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return (row[0]["version"], row[0]["base_version"]) if row else (0, 0)

    def current_version(self) -> int:
        """The last committed batch number, 0 before the first merge."""
        return self._committed()[0]

    @staticmethod
    def _reduce(parts: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _state(self, version: int, base_version: int) -> DataFrame | None:
        parts = [self.spark.read.parquet(self._snapshot(base_version))] if base_version else []
        parts += [self.spark.read.parquet(self._delta(v)) for v in range(base_version + 1, version + 1)]
        if not parts:
            return None
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        return self._reduce(merged)

    def _add(self, rows: DataFrame, commit: bool) -> int:
        """Merge a batch and return its number. ``commit=False`` stops before the commit, as a crash would."""
        version, base_version = self._committed()
        new_version = version + 1
        self._reduce(rows).write.mode("overwrite").parquet(self._delta(new_version))
        new_base = base_version
        if new_version - base_version >= self.compact_every:
            self._state(new_version, base_version).write.mode("overwrite").parquet(self._snapshot(new_version))
            new_base = new_version
        if commit:
            row = [(new_version, new_base)]
            self.spark.createDataFrame(row, "version int, base_version int").write.mode("append").parquet(self.commits_path)
        return new_version


class RevertStatusTable(MergedTable):
    """Per-claim revert status: claim seen (or), reverted (or) and first revert (minimum) by claim id."""

    @staticmethod
    def _reduce(parts: DataFrame) -> DataFrame:
        return parts.groupBy("claim_id").agg(
            F.max("seen").alias("seen"), F.max("reverted").alias("reverted"), F.min("first_revert").alias("first_revert")
        )

    def merge(self, kept_claims: DataFrame, valid_reverts: DataFrame, commit: bool = True) -> int:
        """Merge a batch: kept claim rows (claim_id) and valid reverts (claim_id, canonical timestamp).

        Returns the new batch number. ``commit=False`` stops before the commit, as a crash would.
        """
        claims = kept_claims.select(
            "claim_id", F.lit(True).alias("seen"), F.lit(False).alias("reverted"), F.lit(None).cast("timestamp").alias("first_revert")
        )
        reverts = valid_reverts.select(
            "claim_id", F.lit(False).alias("seen"), F.lit(True).alias("reverted"), timestamp_instant(F.col("timestamp")).alias("first_revert")
        )
        return self._add(claims.unionByName(reverts), commit)

    def table(self) -> DataFrame:
        """One row per claim seen so far: claim_id, reverted, first_revert (earliest revert instant)."""
        state = self._state(*self._committed())
        if state is None:
            return self.spark.createDataFrame([], "claim_id string, reverted boolean, first_revert timestamp")
        return state.filter(F.col("seen")).select("claim_id", "reverted", "first_revert")


class ClaimHistory(MergedTable):
    """The versions of every claim, from what each file time delivered for it.

    Stored is one content per claim and file time, also where it repeats the one before: a batch that arrives
    late can then change the versions around it.
    """

    CONTENT = ["ndc", "npi", "quantity", "price", "timestamp"]

    @staticmethod
    def _reduce(parts: DataFrame) -> DataFrame:
        return parts.groupBy("claim_id", "file_time").agg(F.max("content").alias("content"))

    def merge(self, raw_claims: DataFrame, commit: bool = True) -> int:
        """Merge the valid ones of a batch of raw claims. If rows of one claim and file time disagree, the greatest content counts."""
        claims = cleaning.valid_claims_with(raw_claims, "file_time").withColumn("price", F.col("price") + F.lit(0.0))  # -0.0 is 0.0
        return self._add(claims.select("claim_id", "file_time", F.struct(*self.CONTENT).alias("content")), commit)

    def table(self) -> DataFrame:
        """One row per version: claim_id, version (from 1), the content, valid_from and valid_to (null for the current one).

        A version starts at a claim's first file time and wherever the content differs from that at the file time before.
        """
        state = self._state(*self._committed())
        if state is None:
            content = "ndc string, npi string, quantity double, price double, timestamp string"
            return self.spark.createDataFrame([], f"claim_id string, version bigint, {content}, valid_from timestamp_ntz, valid_to timestamp_ntz")
        in_time = Window.partitionBy("claim_id").orderBy("file_time")
        starts = state.withColumn("before", F.lag("content").over(in_time)).where("before is null or before <> content")
        return starts.select(
            "claim_id",
            F.row_number().over(in_time).cast("long").alias("version"),
            "content.*",
            F.col("file_time").alias("valid_from"),
            F.lead("file_time").over(in_time).alias("valid_to"),
        )


class PharmacyDimension:
    """The (npi, chain) dimension grown by merging pharmacy files."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.path = table_dir.rstrip("/")

    def table(self) -> DataFrame:
        current = _read_or_none(self.spark, self.path)
        if current is None:
            return self.spark.createDataFrame([], "npi string, chain string")
        return current

    def merge(self, raw_pharmacies: DataFrame) -> None:
        """Add the batch's distinct cleaned pairs that the dimension lacks."""
        pairs = cleaning.clean_pharmacies(raw_pharmacies)
        current = self.table()
        cond = (pairs["npi"] == current["npi"]) & pairs["chain"].eqNullSafe(current["chain"])
        new_pairs = pairs.join(current, cond, "left_anti")
        new_pairs.write.mode("append").parquet(self.path)


def kept_claim_ids(raw_claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claim ids of valid claims of known pharmacies."""
    return reconcile.attach_chain(cleaning.clean_claims(raw_claims), pharmacies).select("claim_id")

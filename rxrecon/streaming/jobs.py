"""Streaming jobs. Each returns its started queries; ``await_all`` waits for them.

Delivery guarantees. File sinks commit through Spark's
checkpoint and sink logs, so a restart from the checkpoint neither loses nor repeats rows.
``foreachBatch`` jobs write each micro-batch under its batch id with dynamic partition
overwrite and publish report snapshots only after they are complete, so a batch replayed
after a restart overwrites its own output instead of adding to it.

Exactness. The running metrics and cheapest-chain reports are recomputed per micro-batch
for the groups the batch touches only (new claims, and claims a new revert cancels), from the
stored claims. Sums are therefore taken over exactly the current active rows
instead of being adjusted by retractions, which would leave float residue. Claims and reports are stored in
buckets by drug, and a batch reads and writes only those of its own drugs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxrecon.operators import cleaning, reconcile, reports
from rxrecon.operators.key_filters import possible_matches


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_batches(rows: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _write_batch(df: DataFrame, path: str, batch_id: int, *buckets: str) -> None:
    """Store ``df`` as the batch's part of a table; a batch that is replayed overwrites its own."""
    if not buckets:  # straight into the batch's folder, as rows are sorted before they are told apart by folder
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/batch_id={batch_id}")
        return
    made = df.withColumn("batch_id", F.lit(batch_id))
    made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*buckets, "batch_id").parquet(path)


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _store_arrived(batch: DataFrame, path: str, batch_id: int, claims: list[str], reverts: list[str]) -> tuple[DataFrame, ...]:
    """Store a batch of ``_cleaned_union`` in one pass. Returns claims of earlier batches, of this one, and the same for reverts."""
    _write_batch(batch, path, batch_id)
    found = batch.sparkSession.read.parquet(path)
    return tuple(
        found.where((F.col("_kind") == kind) & when).select(*columns)
        for kind, columns in (("claim", claims), ("revert", reverts))
        for when in (F.col("batch_id") < batch_id, F.col("batch_id") == batch_id)
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped (available-now queries stop when the input is drained)."""
    for query in queries:
        query.awaitTermination()


def clean_claims_stream(
    claims: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append valid claims (with file_name) to a table and rejected rows (with reason) to a quarantine."""
    valid = cleaning.valid_claims_with(claims, "file_name")
    rejected = cleaning.rejected_claims(claims)
    return [
        _start(valid, table_path, f"{checkpoint_dir}/valid", available_now),
        _start(rejected, quarantine_path, f"{checkpoint_dir}/rejected", available_now),
    ]


def file_quality_stream(claims: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count the rows of each delivered claim file as they land; ``file_quality`` reads the counts.

    A file's rows may land in several parts and micro-batches, so counts are stored per batch and
    added up when read. No row is ever too late.
    """
    valid = F.count(F.when(F.col("reason").isNull(), F.lit(1)))

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name", "file_time").agg(F.count(F.lit(1)).alias("rows"), valid.alias("valid"))
        _write_batch(counts, out_path, batch_id)

    return _start_batches(cleaning.annotate_claims(claims), store, checkpoint_dir, available_now)


def file_quality(spark: SparkSession, path: str) -> DataFrame:
    """Per delivery (file_name, file_time): rows read, valid and rejected, of all batches so far."""
    counts = spark.read.parquet(path).groupBy("file_name", "file_time").agg(F.sum("rows").alias("rows"), F.sum("valid").alias("valid"))
    return counts.withColumn("rejected", F.col("rows") - F.col("valid"))


def daily_fills_on_time_stream(
    claims: DataFrame,
    pharmacies: DataFrame,
    out_path: str,
    checkpoint_dir: str,
    close_after_days: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each day's fills and revenue per drug once the day closes, from files that landed before.

    A day closes ``close_after_days`` days after it ends, as told by the landing times of the files read so far. Whether a row is on time
    depends on its own file's landing time alone: if such a file is read after the day was emitted, the day is emitted again.
    Call ``close_open_days`` at the end of the stream; ``daily_fills`` reads what was emitted.
    """
    spark, path = claims.sparkSession, out_path.rstrip("/")
    # A valid timestamp begins with its date, so the canonical text is not needed.
    dated = claims.withColumn("day", F.substring("timestamp", 1, 10))
    kept = reconcile.attach_chain(cleaning.valid_claims_with(dated, "file_time", "day"), pharmacies)
    rows = kept.select(F.to_date("day").alias("day"), "ndc", "price", "file_time")
    closes = F.date_add("day", close_after_days + 1)

    def store(batch: DataFrame, batch_id: int) -> None:
        on_time = F.col("file_time") < closes.cast("timestamp_ntz")
        sums = batch.groupBy("day", "ndc").agg(
            F.count(F.when(on_time, F.lit(1))).alias("fills"), F.sum(F.when(on_time, F.col("price"))).alias("revenue"), F.max("file_time").alias("landed")
        )
        _write_batch(sums.withColumn("closes", closes.cast("timestamp_ntz")), f"{path}/sums", batch_id)
        stored = spark.read.parquet(f"{path}/sums").where(F.col("batch_id") <= batch_id)
        then, now = stored.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("landed"))), F.max("landed")).first()
        if now is None:
            return
        due = stored.where(F.col("closes") <= _moment(now))
        if then is not None:
            was_closed = F.col("closes") <= _moment(then)
            again = due.where(was_closed & (F.col("batch_id") == batch_id) & (F.col("fills") > 0)).select("day").distinct()
            due = due.where(~was_closed).unionByName(due.where(was_closed).join(F.broadcast(again), "day", "left_semi"))
        _write_batch(_day_totals(due), f"{path}/emitted", 2 * batch_id)

    return _start_batches(rows, store, checkpoint_dir, available_now)


def _moment(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def _day_totals(sums: DataFrame) -> DataFrame:
    return sums.where("fills > 0").groupBy("day", "ndc").agg(F.sum("fills").alias("fills"), F.sum("revenue").alias("revenue"))


def close_open_days(spark: SparkSession, path: str) -> None:
    """Emit the days that are still open once the stream has ended. If it goes on later, they are emitted again when they close."""
    sums = _read_table(spark, f"{path.rstrip('/')}/sums")
    now, last = (None, None) if sums is None else sums.agg(F.max("landed"), F.max("batch_id")).first()
    if now is not None:
        _write_batch(_day_totals(sums.where(F.col("closes") > _moment(now))), f"{path.rstrip('/')}/emitted", 2 * last + 1)


def daily_fills(spark: SparkSession, path: str) -> DataFrame:
    """(day, ndc, fills, revenue) of the days emitted so far, as last emitted. A day is always emitted with all its drugs."""
    emitted = _read_table(spark, f"{path.rstrip('/')}/emitted")
    if emitted is None:
        return spark.createDataFrame([], "day date, ndc string, fills long, revenue double")
    last = emitted.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return emitted.join(F.broadcast(last), ["day", "batch_id"], "left_semi").select("day", "ndc", "fills", "revenue")


def revert_matching_stream(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Matched reverts with their claim's npi and chain, whichever side arrives first, each row once; ``revert_matches`` reads them.

    Both inputs are stored beside the checkpoint as they arrive. A batch matches its reverts with all claims so far, and earlier
    reverts with those (claim_id, npi, chain) that it brings for the first time. Only claims that may match are shuffled.
    """
    path = f"{checkpoint_dir.rstrip('/')}/arrived"
    triple, revert = ["claim_id", "npi", "chain"], ["id", "claim_id", "timestamp"]

    def process(batch: DataFrame, batch_id: int) -> None:
        known, arrived, waiting, cancelling = _store_arrived(batch, path, batch_id, triple, revert)

        matched = reconcile.match_reverts(cancelling, possible_matches(known.unionByName(arrived), cancelling, ["claim_id"]))
        awaited = possible_matches(arrived, waiting, ["claim_id"]).join(waiting, "claim_id", "left_semi").distinct().persist()
        seen = possible_matches(known, awaited, ["claim_id"]).withColumn("_seen", F.lit(True))
        first = awaited.unionByName(seen, allowMissingColumns=True).groupBy("claim_id", "npi", "chain").agg(F.max("_seen").alias("_seen"))
        late = reconcile.match_reverts(possible_matches(waiting, awaited, ["claim_id"]), first.where("_seen is null"))
        _write_batch(matched.unionByName(late), out_path, batch_id)
        awaited.unpersist()

    kept = reconcile.attach_chain(cleaning.clean_claims(claims), pharmacies).select(*triple)
    rows = _cleaned_union(kept, cleaning.clean_reverts(reverts).select(*revert))
    return _start_batches(rows, process, f"{checkpoint_dir.rstrip('/')}/stream", available_now)


def revert_matches(spark: SparkSession, path: str) -> DataFrame:
    """(id, claim_id, timestamp, npi, chain) of the reverts matched so far."""
    found = _read_table(spark, path)
    if found is None:
        return spark.createDataFrame([], "id string, claim_id string, timestamp string, npi string, chain string")
    return found.drop("batch_id")


STORED_CLAIM_COLUMNS = ["claim_id", "ndc", "npi", "chain", "price", "unit_price"]
# Buckets of a running report's store. Each batch writes a file per bucket it touches, so small tables want fewer.
BUCKETS = 64
# The groups of each running report.
REPORT_KEYS = {"metrics": ["npi", "ndc"], "cheapest_chains": ["ndc"]}


class _BucketStore:
    """What a running report is made from, and the report itself, in buckets.

    Claims, the ids of those that are reverted and the report lie in buckets by drug. To find each other, whichever comes first, claim
    and revert ids also lie in buckets by id. A batch adds the new rows of the groups that it changed to the report; readers take each
    group's last committed ones. The number of buckets must stay the same for as long as the store lives.
    """

    def __init__(self, spark: SparkSession, base: str, buckets: int = BUCKETS):
        self.spark = spark
        self.base = base.rstrip("/")
        self.buckets = buckets

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def buckets_of(self, df: DataFrame, column: str) -> list[int]:
        """The buckets of the values in ``column``."""
        return [r[0] for r in df.select(self._bucket(column)).distinct().collect()]

    def add(self, name: str, rows: DataFrame, key: str, batch_id: int) -> None:
        _write_batch(rows.withColumn("bucket", self._bucket(key)), f"{self.base}/{name}", batch_id, "bucket")

    def read(self, name: str, buckets: list[int], batch_id: int, like: DataFrame) -> DataFrame:
        """The rows that batches up to ``batch_id`` stored in these buckets; other buckets' files are not opened."""
        found = _read_table(self.spark, f"{self.base}/{name}")
        if found is None:
            return self.spark.createDataFrame([], like.schema)
        return found.where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id)).select(*like.columns)

    def publish(self, name: str, batch_id: int, fresh: DataFrame, emptied: DataFrame) -> None:
        """Make ``fresh`` the current rows of its groups; groups of ``emptied`` that it lacks leave the report."""
        rows = fresh.withColumn("_kept", F.lit(True)).unionByName(emptied.withColumn("_kept", F.lit(False)), allowMissingColumns=True)
        rows.withColumn("bucket", self._bucket("ndc")).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.base}/{name}/v={batch_id}")
        done = self.spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("v")
        done.write.mode("append").parquet(f"{self.base}/{name}_commits")

    def report(self, name: str) -> DataFrame | None:
        """The report as last committed; None if there is nothing yet."""
        commits, rows = _read_table(self.spark, f"{self.base}/{name}_commits"), _read_table(self.spark, f"{self.base}/{name}")
        if commits is None or rows is None:
            return None
        keys, columns = REPORT_KEYS[name], [c for c in rows.columns if c not in ("_kept", "v", "bucket")]
        committed = rows.where(F.col("v").isin([r.v for r in commits.distinct().collect()]))
        values = F.struct("_kept", *(c for c in columns if c not in keys))
        last = committed.groupBy(*keys).agg(F.max_by(values, F.struct("v", "_kept")).alias("_last"))
        return last.select(*keys, "_last.*").where("_kept").select(*columns)


def _tagged_union(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """One stream of both inputs, tagged by kind, so one micro-batch sees both sides together."""
    c = claims.select(F.lit("claim").alias("_kind"), *[F.col(x) for x in claims.columns])
    r = reverts.select(
        F.lit("revert").alias("_kind"),
        F.col("id"),
        F.lit(None).cast("string").alias("ndc"),
        F.lit(None).cast("string").alias("npi"),
        F.lit(None).cast("string").alias("quantity"),
        F.lit(None).cast("string").alias("price"),
        F.col("timestamp"),
        F.lit(None).cast("string").alias("note"),
        F.col("file_name"),
        F.col("file_time"),
        F.col("claim_id"),
    )
    return c.withColumn("claim_id", F.lit(None).cast("string")).unionByName(r)


def _cleaned_union(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """One stream of cleaned claims and reverts, tagged by kind. Only the columns that a job needs pass through its batches."""
    tagged = (rows.withColumn("_kind", F.lit(kind)) for kind, rows in (("claim", claims), ("revert", reverts)))
    return next(tagged).unionByName(next(tagged), allowMissingColumns=True)


def _affected_report_stream(
    claims: DataFrame,
    reverts: DataFrame,
    pharmacies: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    report_name: str,
    build_report,
    available_now: bool,
    buckets: int,
) -> StreamingQuery:
    store, keys = _BucketStore(claims.sparkSession, state_dir, buckets), REPORT_KEYS[report_name]
    raw_claim_cols = [c for c in claims.columns]
    raw_revert_cols = ["id", "claim_id", "timestamp", "file_name", "file_time"]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_claims = reconcile.attach_chain(
            cleaning.clean_claims(batch.filter(F.col("_kind") == "claim").select(*raw_claim_cols)), pharmacies
        ).select(*STORED_CLAIM_COLUMNS).persist()
        new_reverts = reconcile.revert_ids(
            cleaning.clean_reverts(batch.filter(F.col("_kind") == "revert").select(*raw_revert_cols))
        ).persist()
        places = new_claims.select("claim_id", "npi", "ndc")
        store.add("claims", new_claims, "ndc", batch_id)
        store.add("claim_ids", places, "claim_id", batch_id)
        store.add("revert_ids", new_reverts, "claim_id", batch_id)

        # Claims that this batch's reverts cancel, and claims of this batch that are cancelled already.
        known = possible_matches(store.read("claim_ids", store.buckets_of(new_reverts, "claim_id"), batch_id, places), new_reverts, ["claim_id"])
        waiting = store.read("revert_ids", store.buckets_of(new_claims, "claim_id"), batch_id, new_reverts)
        arrived = possible_matches(places, waiting, ["claim_id"])
        hit = known.join(new_reverts, "claim_id", "left_semi").unionByName(arrived.join(waiting, "claim_id", "left_semi")).distinct().persist()
        store.add("reverted", hit, "ndc", batch_id)

        affected = new_claims.select(*keys).unionByName(hit.select(*keys)).distinct().persist()
        changed = store.buckets_of(affected, "ndc")
        if changed:
            # A group that passes by chance comes with all its claims, so its rows are right too.
            touched = possible_matches(store.read("claims", changed, batch_id, new_claims), affected, keys)
            fresh = build_report(reconcile.flag_few_reverted(touched, store.read("reverted", changed, batch_id, hit)))
            store.publish(report_name, batch_id, fresh, hit.select(*keys).distinct())
        for stored in (batch, new_claims, new_reverts, hit, affected):
            stored.unpersist()

    return _start_batches(_tagged_union(claims, reverts), process, checkpoint_dir, available_now)


def pharmacy_drug_metrics_stream(
    claims: DataFrame,
    reverts: DataFrame,
    pharmacies: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Keep the pharmacy and drug metrics current; a revert counts whenever its claim arrives."""
    return _affected_report_stream(
        claims, reverts, pharmacies, state_dir, checkpoint_dir, "metrics", reports.pharmacy_drug_metrics, available_now, buckets
    )


def cheapest_chains_stream(
    claims: DataFrame,
    reverts: DataFrame,
    pharmacies: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Keep the two cheapest chains per drug current; a later revert removes its claim from the means.

    Each batch's claims are summed per drug and chain. The sums of an earlier batch are made again, from its stored claims, only
    for those drugs and chains of which a claim was cancelled since. A mean is taken over the sums of all batches.
    """
    spark = claims.sparkSession
    store, path = _BucketStore(spark, state_dir, buckets), state_dir.rstrip("/")
    group, priced = ["ndc", "chain", "part"], ["claim_id", "ndc", "chain", "unit_price", F.col("batch_id").cast("long").alias("part")]

    def process(batch: DataFrame, batch_id: int) -> None:
        known, arrived, waiting, cancelling = _store_arrived(batch, f"{path}/arrived", batch_id, priced, ["claim_id"])
        hit = possible_matches(known, cancelling, ["claim_id"]).join(cancelling, "claim_id", "left_semi").select(*group).distinct().persist()
        touched = arrived.unionByName(possible_matches(known, hit, group))
        flagged = reconcile.flag_few_reverted(touched, waiting.unionByName(cancelling))
        active = F.when(~F.col("is_reverted"), F.col("unit_price"))
        _write_batch(flagged.groupBy(*group).agg(F.count(active).alias("claims"), F.sum(active).alias("total")), f"{path}/sums", batch_id)
        hit.unpersist()

        sums = _read_table(spark, f"{path}/sums")
        if sums is None:
            return
        drugs = sums.where(F.col("batch_id") == batch_id).select("ndc").distinct().persist()
        if not drugs.isEmpty():
            latest = possible_matches(sums.where(F.col("batch_id") <= batch_id), drugs, ["ndc"]).groupBy(*group).agg(
                F.max_by("claims", "batch_id").alias("claims"), F.max_by("total", "batch_id").alias("total")
            )
            means = latest.groupBy("ndc", "chain").agg(F.try_divide(F.sum("total"), F.sum("claims")).alias("avg_price"))
            store.publish("cheapest_chains", batch_id, reports.cheapest_of_prices(means.where("avg_price is not null")), drugs)
        drugs.unpersist()

    kept = reconcile.attach_chain(cleaning.clean_claims(claims), pharmacies).where("chain is not null")
    rows = _cleaned_union(kept.select("claim_id", "ndc", "chain", "unit_price"), cleaning.clean_reverts(reverts).select("claim_id"))
    return _start_batches(rows, process, checkpoint_dir, available_now)


def latest_report(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """A report kept by a ``foreachBatch`` job, as last published; None if no batch had a row for it."""
    return _BucketStore(spark, state_dir).report(name)

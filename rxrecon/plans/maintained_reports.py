"""The three reports kept in step with a stored claims table to which files are added and from which they are withdrawn.

A refresh looks up which files were loaded or withdrawn since the last one, recomputes only the drugs on their
claims and publishes each report as a new version. The changes it covered are noted last, so a refresh that
stops half-way is simply repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxrecon.operators import reconcile, reports
from rxrecon.plans.incremental import ClaimFileLoader
from rxrecon.plans.report_job import REPORT_NAMES, REPORT_ORDER, read_report
from rxrecon.session import stored
from rxrecon.sources import sinks


class MaintainedReports:
    """The reports below ``outdir``, made from the claims of ``loader``."""

    def __init__(self, spark: SparkSession, loader: ClaimFileLoader, outdir: str, k: int = 5):
        self.spark = spark
        self.loader = loader
        self.outdir = outdir.rstrip("/")
        self.k = k

    def read(self, name: str) -> DataFrame:
        """One report as last published."""
        return read_report(self.spark, self.outdir, name)

    def _covered(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.outdir}/covered_changes")
        except AnalysisException:
            return None

    def refresh(self, pharmacies: DataFrame, reverts: DataFrame) -> bool:
        """Bring the reports up to date; False if no file was loaded or withdrawn since the last refresh.

        ``pharmacies`` and ``reverts`` are cleaned tables. Reports follow changes of the claims only: after new pharmacies or
        reverts, start a new ``outdir``.
        """
        changes, covered = self.loader.changes(), self._covered()
        if changes is None:
            return False
        pending = stored(changes if covered is None else changes.join(covered, "change_id", "left_anti"))
        if pending.isEmpty():
            return False
        claims = self.loader.table().drop("file_name")
        touched = None
        if covered is not None:
            touched = stored(self.loader.table(pending).select("npi", "ndc").distinct())
            claims = claims.join(touched.select("ndc").distinct(), "ndc", "left_semi")
        flagged = reconcile.attach_chain(reconcile.flag_few_reverted(claims, reverts), pharmacies)
        flagged = stored(flagged.drop("claim_id", "timestamp"))
        active = reconcile.active_claims(flagged)
        for name in REPORT_NAMES:
            keys = REPORT_ORDER[name]
            groups = None if touched is None else touched.select(*keys).distinct()
            if name == "metrics_by_npi_ndc":
                made = reports.pharmacy_drug_metrics(flagged if groups is None else flagged.join(groups, keys, "left_semi"))
            elif name == "top2_chains_by_ndc":
                made = reports.cheapest_chains(active)
            else:
                made = reports.common_quantities(active, self.k)
            if groups is not None:
                made = self.read(name).join(groups, keys, "left_anti").unionByName(made)
            sinks.write_json_report(made, f"{self.outdir}/{name}", keys, "gzip")
        pending.select("change_id").distinct().coalesce(1).write.mode("append").parquet(f"{self.outdir}/covered_changes")
        return True

"""Ready-made jobs over the decoded tables in one folder.

Each function takes a SparkSession and the folder that holds ``pharmacy_list``,
``claim_events`` and ``revert_events`` (Parquet) and returns a lazy DataFrame; nothing runs until
the caller acts on it. They wire the operators together the way the batch job does, so a
result here is exactly what the corresponding report or audit holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxrecon import schemas
from rxrecon.operators import analytics, approximate, audits, cleaning, models, monthly, reconcile, reports
from rxrecon.plans import incremental, report_diff, report_job
from rxrecon.plans.maintained_reports import MaintainedReports
from rxrecon.session import checkpoint_root, scratch_path, stored
from rxrecon.sources import inventory, sinks, tables

# Cut-off of the as-of metrics: files delivered before this instant (UTC).
AS_OF_CUTOFF = "2024-07-01 00:00:00"

# The day whose deliveries are withdrawn from the stored claims.
WITHDRAWN_DAY = "2024-06-14"

# The compared reports: an earlier run on files delivered before the one instant, a later run on those from the other on (UTC).
EARLIER_UNTIL = "2024-10-01 00:00:00"
LATER_FROM = "2024-04-01 00:00:00"

# The two half-years whose revenue is compared, as first and last month.
FIRST_HALF = ("2024-01", "2024-06")
SECOND_HALF = ("2024-07", "2024-12")


class Inputs:
    """The three decoded tables of one folder and the cleaned frames derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, delivered_before: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.delivered_before = delivered_before

    def _delivered(self, df: DataFrame) -> DataFrame:
        if self.delivered_before is None:
            return df
        return df.filter(F.col("file_time") < F.lit(self.delivered_before).cast("timestamp_ntz"))

    def raw_claims(self) -> DataFrame:
        return self._delivered(tables.read_claim_events(self.spark, self.base_dir))

    def raw_reverts(self) -> DataFrame:
        return self._delivered(tables.read_revert_events(self.spark, self.base_dir))

    def raw_pharmacies(self) -> DataFrame:
        return tables.read_pharmacy_list(self.spark, self.base_dir)

    def claims(self) -> DataFrame:
        return cleaning.clean_claims(self.raw_claims())

    def reverts(self) -> DataFrame:
        return cleaning.clean_reverts(self.raw_reverts())

    def pharmacies(self) -> DataFrame:
        return cleaning.clean_pharmacies(self.raw_pharmacies())

    def claims_with_chain(self) -> DataFrame:
        return reconcile.attach_chain(self.claims(), self.pharmacies())

    def flagged(self) -> DataFrame:
        return reconcile.flagged_claims(self.claims(), self.pharmacies(), self.reverts())

    def pharmacy_drug_metrics(self) -> DataFrame:
        return reports.pharmacy_drug_metrics_of(reconcile.flag_reverted(self.claims(), self.reverts()), self.pharmacies())

    def active(self) -> DataFrame:
        return reconcile.active_claims(self.flagged())


# Cleaning.

def clean_pharmacies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (npi, chain) pairs of the pharmacy list."""
    return Inputs(spark, base_dir).pharmacies()


def clean_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid claims with typed quantity and price, unit price and canonical timestamp."""
    return Inputs(spark, base_dir).claims()


def clean_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reverts with canonical timestamps."""
    return Inputs(spark, base_dir).reverts()


# Reconciliation.

def claims_with_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid claims of known pharmacies with the pharmacy's chain."""
    return Inputs(spark, base_dir).claims_with_chain()


def matched_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reverts of kept claims with the claim's npi and chain."""
    inputs = Inputs(spark, base_dir)
    return reconcile.match_reverts(inputs.reverts(), inputs.claims_with_chain())


def flagged_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept claim rows with ``is_reverted``."""
    return Inputs(spark, base_dir).flagged()


def active_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept claim rows that no valid revert cancels."""
    return Inputs(spark, base_dir).active()


# Reports.

def pharmacy_drug_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main report: fills, reverts, mean unit price and total price per pharmacy and drug."""
    return Inputs(spark, base_dir).pharmacy_drug_metrics()


def metrics_without_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main report for a first run with no revert input."""
    inputs = Inputs(spark, base_dir)
    return reports.metrics_without_reverts(inputs.claims(), inputs.pharmacies())


def cheapest_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two cheapest chains per drug, as a nested list."""
    return reports.cheapest_chains(Inputs(spark, base_dir).active())


def cheapest_chains_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheapest-chains report, one row per drug and rank."""
    return reports.cheapest_chains_flat(Inputs(spark, base_dir).active())


def common_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most common quantities per drug."""
    return reports.common_quantities(Inputs(spark, base_dir).active())


def common_quantities_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The common-quantities report, one row per drug and rank."""
    return reports.common_quantities_flat(Inputs(spark, base_dir).active())


def chain_drug_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unit price of active claims per drug and chain, unranked."""
    return reports.chain_drug_prices(Inputs(spark, base_dir).active())


def quantity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active claims per drug and quantity."""
    return reports.quantity_counts(Inputs(spark, base_dir).active())


# Analytic views.

def drug_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main report's measures per drug."""
    return analytics.drug_metrics(Inputs(spark, base_dir).flagged())


def chain_drug_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main report's measures per chain and drug."""
    return analytics.chain_drug_metrics(Inputs(spark, base_dir).flagged())


def chain_revert_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of fills reverted per chain."""
    return analytics.chain_revert_rates(Inputs(spark, base_dir).flagged())


def pharmacy_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pharmacy totals over all drugs."""
    return analytics.pharmacy_totals(Inputs(spark, base_dir).flagged())


def daily_drug_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fills, reverts and active revenue per drug."""
    return analytics.daily_drug_activity(Inputs(spark, base_dir).flagged())


def monthly_chain_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly active revenue and fills per chain with the month-over-month change."""
    return analytics.monthly_chain_revenue(Inputs(spark, base_dir).active())


def revert_delay_by_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between fill and revert per chain."""
    inputs = Inputs(spark, base_dir)
    return analytics.revert_delay_by_chain(inputs.reverts(), inputs.claims_with_chain())


def reverts_before_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched reverts dated before their claim."""
    inputs = Inputs(spark, base_dir)
    return analytics.reverts_before_claim(inputs.reverts(), inputs.claims_with_chain())


def unit_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active claims priced above five times their drug's median unit price."""
    needed = Inputs(spark, base_dir).active().select("claim_id", "ndc", "npi", "chain", "unit_price")
    return analytics.unit_price_outliers(stored(needed))


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid claim rows delivered more than a week after the fill, per delivery day."""
    raw = Inputs(spark, base_dir).raw_claims()
    return analytics.late_deliveries(cleaning.valid_claims_with(raw, "file_time"))


def top_pharmacies_per_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten pharmacies with the highest active revenue per chain."""
    return analytics.top_pharmacies_per_chain(Inputs(spark, base_dir).active())


def chain_share_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chain's share of a drug's active fills."""
    return analytics.chain_share_by_drug(Inputs(spark, base_dir).active())


def chain_revenue_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chain's change in active revenue from one half-year to the next, split into volume, price, and drugs gained or lost."""
    return analytics.chain_revenue_drivers(Inputs(spark, base_dir).active(), FIRST_HALF, SECOND_HALF)


def cheapest_chain_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drug, spending on active claims and what it would have been at the cheapest chain's mean price."""
    return analytics.cheapest_chain_savings(Inputs(spark, base_dir).active())


def pharmacy_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed pharmacy's longest run of days without a fill."""
    inputs = Inputs(spark, base_dir)
    return analytics.pharmacy_silences(inputs.claims(), inputs.pharmacies())


def metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fills and active revenue at four levels in one result."""
    return analytics.metrics_rollup(Inputs(spark, base_dir).flagged())


# Sketches and samples.

def approx_pharmacies_per_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct pharmacies per drug."""
    return approximate.approx_pharmacies_per_drug(Inputs(spark, base_dir).claims_with_chain())


def approx_unit_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate unit-price percentiles per drug."""
    return approximate.approx_unit_price_quantiles(Inputs(spark, base_dir).active())


def approx_frequent_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantities holding at least a tenth of a drug's active fills."""
    return approximate.approx_frequent_quantities(Inputs(spark, base_dir).active())


def sampled_drug_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active revenue per drug estimated from a one percent sample."""
    inputs = Inputs(spark, base_dir)
    return approximate.sampled_drug_revenue(inputs.claims_with_chain(), inputs.reverts())


def stratified_claim_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 100 active claims per drug."""
    return approximate.stratified_claim_sample(Inputs(spark, base_dir).active())


# Audits.

def _write_quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    rejected.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def rejected_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows that validation drops, with the first rule broken, written to a quarantine table."""
    rejected = cleaning.rejected_claims(Inputs(spark, base_dir).raw_claims())
    return _write_quarantine(spark, rejected, "rejected-claims")


def rejected_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revert rows that validation drops, with the rule broken, written to a quarantine table."""
    rejected = cleaning.rejected_reverts(Inputs(spark, base_dir).raw_reverts())
    return _write_quarantine(spark, rejected, "rejected-reverts")


def validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of cleaning and reconciliation."""
    inputs = Inputs(spark, base_dir)
    claims = stored(inputs.claims().select("claim_id", "npi"))
    return audits.stage_counts(inputs.raw_pharmacies(), inputs.raw_claims(), inputs.raw_reverts(), claims=claims)


def duplicate_claim_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim ids on more than one valid row."""
    return audits.duplicate_claim_ids(Inputs(spark, base_dir).claims())


def multi_chain_pharmacies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pharmacies listed under more than one chain."""
    return audits.multi_chain_pharmacies(Inputs(spark, base_dir).pharmacies())


def chain_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain names equal up to case, white space or Unicode form."""
    return audits.chain_name_variants(Inputs(spark, base_dir).pharmacies())


def ndc_format_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drug codes that are not eleven plain digits."""
    return audits.ndc_format_issues(Inputs(spark, base_dir).claims())


def unknown_pharmacy_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid claims of pharmacies missing from the pharmacy list."""
    inputs = Inputs(spark, base_dir)
    return reconcile.unknown_pharmacy_claims(inputs.claims(), inputs.pharmacies())


def pharmacy_id_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed pharmacies that the unknown pharmacy ids on claims are most likely misspellings of."""
    return audits.pharmacy_id_suggestions(unknown_pharmacy_claims(spark, base_dir), Inputs(spark, base_dir).pharmacies())


def orphan_reverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reverts that cancel no kept claim."""
    inputs = Inputs(spark, base_dir)
    return reconcile.orphan_reverts(inputs.reverts(), inputs.claims_with_chain())


def pharmacy_drug_metrics_as_of(spark: SparkSession, base_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The main report from the files delivered before ``cutoff`` only."""
    return Inputs(spark, base_dir, delivered_before=cutoff).pharmacy_drug_metrics()


def metrics_restatements(spark: SparkSession, base_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Pharmacy-drug groups whose metrics changed after ``cutoff``."""
    then = pharmacy_drug_metrics_as_of(spark, base_dir, cutoff)
    return audits.metrics_restatements(then, pharmacy_drug_metrics(spark, base_dir))


# Deliveries and whole jobs.

def skipped_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files (from the feed's line table) that the scans do not read, with the reason."""
    return inventory.skipped_files(inventory.files_of_lines(tables.read_table(spark, base_dir, "feed_lines")))


def table_report_job(spark: SparkSession, base_dir: str, outdir: str | None = None) -> DataFrame:
    """The batch run on the decoded tables; writes all three reports and returns the metrics report."""
    inputs = Inputs(spark, base_dir)
    outdir = outdir or scratch_path(spark, "table-reports")
    report_job.run_on_tables(inputs.raw_claims(), inputs.raw_reverts(), inputs.raw_pharmacies(), outdir)
    return report_job.read_report(spark, outdir, "metrics_by_npi_ndc")


def write_report_files(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the main report as JSON files (explicit nulls, replacing the folder) and read it back."""
    path = path or scratch_path(spark, "metrics-report")
    sinks.write_json_report(pharmacy_drug_metrics(spark, base_dir), path, ["npi", "ndc"])
    return sinks.read_json_report(spark, path, schemas.METRICS)


# Incremental maintenance, driven delivery by delivery over the tables' file times.

def _monthly_cutoffs(df: DataFrame, months: int = 1) -> list[str]:
    """Month starts every ``months`` months, from after the first delivery to after the last one."""
    low, high = df.agg(F.min("file_time"), F.max("file_time")).collect()[0]
    if low is None:
        return []
    cutoffs, year, month = [], low.year, low.month
    while not cutoffs or cutoffs[-1] <= high.strftime("%Y-%m-%d %H:%M:%S"):
        month += months
        while month > 12:
            year, month = year + 1, month - 12
        cutoffs.append(f"{year:04d}-{month:02d}-01 00:00:00")
    return cutoffs


def ingest_claim_files_incremental(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load claim files run by run (one run per quarter of deliveries, one run stopped before its
    commit and rerun) and return the final cleaned table with file names."""
    raw = tables.read_claim_events(spark, base_dir)
    loader = incremental.ClaimFileLoader(spark, table_dir or scratch_path(spark, "claims-table"))
    previous = "0001-01-01 00:00:00"
    for i, cutoff in enumerate(_monthly_cutoffs(raw, months=3)):
        since, until = (F.lit(t).cast("timestamp_ntz") for t in (previous, cutoff))
        delivered = raw.filter((F.col("file_time") >= since) & (F.col("file_time") < until))
        previous = cutoff
        if i == 1:
            loader.load(delivered, commit=False)
        loader.load(delivered)
    return loader.table()


def merge_late_reverts(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge claims and reverts, two months of deliveries per batch, into the per-claim revert status table."""
    inputs = Inputs(spark, base_dir)
    raw_claims, raw_reverts, pharmacies = inputs.raw_claims(), inputs.raw_reverts(), inputs.pharmacies()
    status = incremental.RevertStatusTable(spark, table_dir or scratch_path(spark, "revert-status"))
    previous = None
    times = raw_claims.select("file_time").unionByName(raw_reverts.select("file_time"))
    for i, cutoff in enumerate(_monthly_cutoffs(times, months=2)):
        def window(df):
            upper = F.col("file_time") < F.lit(cutoff).cast("timestamp_ntz")
            return df.filter(upper if previous is None else upper & (F.col("file_time") >= F.lit(previous).cast("timestamp_ntz")))

        claims = incremental.kept_claim_ids(window(raw_claims), pharmacies)
        reverts = cleaning.clean_reverts(window(raw_reverts))
        if i == 2:
            status.merge(claims, reverts, commit=False)
        status.merge(claims, reverts)
        previous = cutoff
    return status.table()


def refresh_pharmacy_dimension(spark: SparkSession, base_dir: str, table_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Merge pharmacy files into the dimension in file-name order, in ``batches`` ranges of names (the first one rerun)."""
    raw = tables.read_pharmacy_list(spark, base_dir)
    name = F.coalesce("file_name", F.lit(""))
    ranges = raw.select(name.alias("name")).distinct().repartitionByRange(batches, "name").groupBy(F.spark_partition_id()).agg(F.max("name"))
    dimension = incremental.PharmacyDimension(spark, table_dir or scratch_path(spark, "pharmacy-dimension"))
    previous = None
    for last in sorted(r[1] for r in ranges.collect()):
        rows = raw.where(name <= last if previous is None else (name > previous) & (name <= last))
        dimension.merge(rows)
        if previous is None:
            dimension.merge(rows)
        previous = last
    return dimension.table()


def withdraw_claim_files(spark: SparkSession, base_dir: str, day: str = WITHDRAWN_DAY, table_dir: str | None = None) -> DataFrame:
    """Store all claims with their reports, take out what was delivered on ``day``, and return the corrected metrics report."""
    inputs = Inputs(spark, base_dir)
    table_dir = (table_dir or scratch_path(spark, "withdrawals")).rstrip("/")
    loader = incremental.ClaimFileLoader(spark, f"{table_dir}/claims")
    kept = MaintainedReports(spark, loader, f"{table_dir}/reports")
    loader.load(inputs.raw_claims())
    kept.refresh(inputs.pharmacies(), inputs.reverts())
    loader.withdraw(F.to_date("file_time") == F.lit(day).cast("date"))
    kept.refresh(inputs.pharmacies(), inputs.reverts())
    return kept.read("metrics_by_npi_ndc")


def claim_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge each quarter's deliveries into the stored claim history (the second one twice) and return all versions."""
    raw = tables.read_claim_events(spark, base_dir)
    history = incremental.ClaimHistory(spark, table_dir or scratch_path(spark, "claim-history"))
    previous = "0001-01-01 00:00:00"
    for i, cutoff in enumerate(_monthly_cutoffs(raw, months=3)):
        since, until = (F.lit(t).cast("timestamp_ntz") for t in (previous, cutoff))
        delivered = raw.filter((F.col("file_time") >= since) & (F.col("file_time") < until))
        for _ in range(2 if i == 1 else 1):
            history.merge(delivered)
        previous = cutoff
    return history.table()


def report_file_diff(spark: SparkSession, base_dir: str, outdir: str | None = None) -> DataFrame:
    """Write the reports of an earlier and a later run to two folders and list the groups in which they differ."""
    inputs = Inputs(spark, base_dir)
    outdir = (outdir or scratch_path(spark, "compared-reports")).rstrip("/")
    time = F.col("file_time")
    runs = {
        "earlier": time < F.lit(EARLIER_UNTIL).cast("timestamp_ntz"),
        "later": time >= F.lit(LATER_FROM).cast("timestamp_ntz"),
    }
    for name, delivered in runs.items():
        report_job.run_on_tables(
            inputs.raw_claims().where(delivered),
            inputs.raw_reverts().where(delivered),
            inputs.raw_pharmacies(),
            f"{outdir}/{name}",
            compression="gzip",
        )
    return report_diff.diff_reports(spark, f"{outdir}/earlier", f"{outdir}/later")


# Monthly accounts.

def fill_month_development(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each fill month's fills, reverts and revenue developed from one delivery month to the next."""
    inputs = Inputs(spark, base_dir)
    raw_claims, raw_reverts = inputs.raw_claims(), inputs.raw_reverts()
    times = raw_claims.select("file_time").unionByName(raw_reverts.select("file_time"))
    months = sorted(r[0] for r in times.select(monthly.delivery_month(F.col("file_time"))).distinct().collect())
    claims = cleaning.valid_claims_with(raw_claims, "file_time")
    return monthly.fill_month_development(claims, cleaning.valid_reverts_with(raw_reverts, "file_time"), inputs.pharmacies(), months)


def pharmacy_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pharmacy's monthly charges, credits and running balance."""
    inputs = Inputs(spark, base_dir)
    return monthly.pharmacy_statements(inputs.claims(), inputs.reverts(), inputs.pharmacies())


# Models.

def chain_price_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chain's price level net of drug mix (two-way model of log unit price)."""
    return models.chain_price_effects(Inputs(spark, base_dir).active())


def revert_risk_model(spark: SparkSession, base_dir: str) -> models.RiskModel:
    """Revert classifier trained on claims delivered before November 2024, scored on the rest."""
    inputs = Inputs(spark, base_dir)
    claims = cleaning.valid_claims_with(inputs.raw_claims(), "file_time")
    flagged = reconcile.flagged_claims(claims, inputs.pharmacies(), inputs.reverts())
    return models.revert_risk_scores(flagged)


def revert_risk_scores(spark: SparkSession, base_dir: str, metrics_dir: str | None = None) -> DataFrame:
    """Revert risk score per distinct holdout claim.

    The holdout AUC and the time of the run are added to the JSON table ``metrics_dir``, by default
    ``rxrecon-revert-risk-metrics`` in the checkpoint folder.
    """
    model = revert_risk_model(spark, base_dir)
    metrics = spark.range(1).select(F.current_timestamp().alias("run_at"), F.lit(model.holdout_auc).alias("holdout_auc"))
    metrics.write.mode("append").json(metrics_dir or f"{checkpoint_root(spark).rstrip('/')}/rxrecon-revert-risk-metrics")
    return model.scores


def pharmacy_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pharmacy's mean unit price relative to its drugs' medians, over active claims."""
    return analytics.pharmacy_price_index(stored(Inputs(spark, base_dir).active().select("npi", "ndc", "unit_price")))


def revert_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours from fill to revert per chain."""
    inputs = Inputs(spark, base_dir)
    return analytics.revert_delay_quantiles(inputs.reverts(), inputs.claims_with_chain())

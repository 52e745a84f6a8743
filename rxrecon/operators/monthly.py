"""Month by month: how complete a fill month is as deliveries arrive, and what each pharmacy is owed.

Claims are combined per pharmacy and month before the pharmacy list joins, so neither a busy pharmacy nor a
popular month meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxrecon.functions import timestamp_instant


def delivery_month(file_time: Column) -> Column:
    return F.date_format(file_time, "yyyy-MM")


def utc_month(canonical: Column) -> Column:
    """The month (yyyy-MM, UTC) of canonical timestamp text, whatever the session's time zone."""
    local = timestamp_instant(canonical).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local), "yyyy-MM")


def _per_chain(totals: DataFrame, pharmacies: DataFrame, columns: list[str]) -> DataFrame:
    """``totals`` of known pharmacies, with ``columns`` multiplied by the pharmacy's number of chains."""
    chains = pharmacies.groupBy("npi").agg(F.count(F.lit(1)).alias("_chains"))
    times = {c: (F.col(c) * F.col("_chains")).alias(c) for c in columns}
    return totals.join(chains, "npi").select(*(times.get(c, F.col(c)) for c in totals.columns))


def fill_month_development(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, months: list[str]) -> DataFrame:
    """Fills, reverted fills and active revenue of each fill month as known at the end of each of ``months``.

    ``claims`` and ``reverts`` are cleaned rows with their file_time, and ``months`` (yyyy-MM) all months with deliveries. A month in which
    nothing new came repeats the figures before it. A fill month has no row before its first claim is delivered.
    """
    first = reverts.groupBy("claim_id").agg(F.min(delivery_month(F.col("file_time"))).alias("_revert"))
    known = delivery_month(F.col("file_time"))
    rows = claims.join(first, "claim_id", "left").select(
        "npi",
        F.substring("timestamp", 1, 7).alias("fill_month"),
        known.alias("_from"),
        F.when(F.col("_revert").isNotNull(), F.greatest("_revert", known)).alias("_reverted_from"),
        "price",
    )
    steps = ["fill_month", "_from", "_reverted_from"]
    totals = rows.groupBy("npi", *steps).agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_price"))
    # From here on there is one row per combination of three months.
    totals = _per_chain(totals, pharmacies, ["_n", "_price"]).groupBy(*steps).agg(F.sum("_n").alias("_n"), F.sum("_price").alias("_price"))
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m >= F.col("_from"))
    seen = totals.withColumn("known_month", F.explode(later))
    is_reverted = F.coalesce(F.col("_reverted_from") <= F.col("known_month"), F.lit(False))
    return seen.groupBy("fill_month", "known_month").agg(
        F.sum("_n").alias("fills"),
        F.sum(F.when(is_reverted, F.col("_n")).otherwise(0)).alias("reverted"),
        F.coalesce(F.sum(F.when(~is_reverted, F.col("_price"))), F.lit(0.0)).alias("revenue"),
    )


def pharmacy_statements(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per pharmacy and month: fills charged, reversals credited and the balance of all months so far.

    A claim is charged in the month of its fill. If a revert cancels it, its price is credited once, in the month of the earliest
    revert, even if that is before the fill. Months are in UTC. The balance is rounded to cents.
    """
    first = reverts.groupBy("claim_id").agg(F.min(timestamp_instant(F.col("timestamp"))).alias("_at"))
    credited_in = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("_at").cast("timestamp_ntz")), "yyyy-MM")
    entries = F.array(
        F.struct(utc_month(F.col("timestamp")).alias("month"), F.lit(True).alias("is_charge")),
        F.struct(credited_in.alias("month"), F.lit(False).alias("is_charge")),
    )
    rows = claims.join(first, "claim_id", "left").select("npi", "price", F.inline(entries)).where("month is not null")
    charge = F.col("is_charge")
    sums = [
        F.count(F.when(charge, 1)).alias("fills"),
        F.count(F.when(~charge, 1)).alias("reversals"),
        F.coalesce(F.sum(F.when(charge, F.col("price"))), F.lit(0.0)).alias("charged"),
        F.coalesce(F.sum(F.when(~charge, F.col("price"))), F.lit(0.0)).alias("credited"),
    ]
    months = _per_chain(rows.groupBy("npi", "month").agg(*sums), pharmacies, ["fills", "reversals", "charged", "credited"])
    so_far = Window.partitionBy("npi").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("charged") - F.col("credited")).over(so_far)
    return months.withColumn("balance", F.round(balance, 2) + F.lit(0.0))  # -0.0 becomes 0.0

"""Analytic views over flagged and active claims: rollups, time series, rankings and shares.

Every view aggregates with map-side partial aggregation before its shuffle; windows run over
aggregated rows only (per chain-month, per drug-chain, per chain-pharmacy), never over raw
claims, so a drug or pharmacy holding a large share of the rows costs one partial aggregate
per map task rather than one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxrecon.functions import ntz_epoch_micros, timestamp_epoch_micros, timestamp_instant
from rxrecon.operators.reports import flag_metrics, metrics_by
from rxrecon.session import stored

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def drug_metrics(flagged: DataFrame) -> DataFrame:
    """The main report's measures per drug across all pharmacies."""
    return metrics_by(flagged, "ndc")


def chain_drug_metrics(flagged: DataFrame) -> DataFrame:
    """The main report's measures per (chain, ndc); a null chain is a group of its own."""
    return metrics_by(flagged, "chain", "ndc")


def chain_revert_rates(flagged: DataFrame) -> DataFrame:
    """Fills, reverted fills, their ratio and distinct pharmacies per chain."""
    return (
        flagged.groupBy("chain")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.count(F.when(F.col("is_reverted"), F.lit(1))).alias("reverted"),
            F.countDistinct("npi").alias("pharmacies"),
        )
        .select("chain", "fills", "reverted", (F.col("reverted") / F.col("fills")).alias("revert_rate"), "pharmacies")
    )


def pharmacy_totals(flagged: DataFrame) -> DataFrame:
    """Per pharmacy: fills, reverted fills, active revenue and distinct drugs dispensed."""
    return flagged.groupBy("npi").agg(
        *flag_metrics(revenue_name="revenue", with_avg=False), F.countDistinct("ndc").alias("drugs")
    )


def daily_drug_activity(flagged: DataFrame) -> DataFrame:
    """Fills, reverted fills and active revenue per day (date as written) and drug."""
    day = F.to_date(F.substring("timestamp", 1, 10)).alias("day")
    return flagged.groupBy(day, "ndc").agg(*flag_metrics(revenue_name="revenue", with_avg=False))


def monthly_chain_revenue(active: DataFrame) -> DataFrame:
    """Active fills and revenue per chain and month, with the previous calendar month's revenue.

    The previous month is found with a range frame over a month index, so a gap month gives a
    null rather than an older month's value; the window sees one row per chain and month.
    """
    monthly = (
        active.filter(F.col("chain").isNotNull())
        .groupBy("chain", F.substring("timestamp", 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("fills"), F.sum("price").alias("revenue"))
    )
    index = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    previous = Window.partitionBy("chain").orderBy("_month_index").rangeBetween(-1, -1)
    return (
        monthly.withColumn("_month_index", index)
        .withColumn("prev_revenue", F.max("revenue").over(previous))
        .select("chain", "month", "fills", "revenue", "prev_revenue", (F.col("revenue") - F.col("prev_revenue")).alias("change"))
    )


def revert_claim_pairs(reverts: DataFrame, claims_with_chain: DataFrame) -> DataFrame:
    """Distinct (revert_id, claim_id, revert_time, claim_time, chain) of reverts and the kept claims they cancel.

    Pairs a valid revert with each kept claim row of its claim_id; that is the same pairing
    as matching a revert's (claim_id, npi, chain) triple back to the claim rows, without
    building the triples. Times are instants (offset applied, none meaning UTC).

    Both sides are reduced to their distinct join values first, so repeated claim rows (or
    repeated reverts) of one hot claim id never multiply into pairs before the final distinct.
    """
    r = reverts.select(F.col("id").alias("revert_id"), "claim_id", F.col("timestamp").alias("_rts")).distinct()
    c = claims_with_chain.select("claim_id", F.col("timestamp").alias("_cts"), "chain").distinct()
    return (
        r.join(c, on="claim_id", how="inner")
        .select(
            "revert_id",
            "claim_id",
            timestamp_instant(F.col("_rts")).alias("revert_time"),
            timestamp_instant(F.col("_cts")).alias("claim_time"),
            "chain",
        )
        .distinct()
    )


def _hours_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def reverts_before_claim(reverts: DataFrame, claims_with_chain: DataFrame) -> DataFrame:
    """Matched reverts dated strictly before the claim they cancel, with the lead in hours."""
    pairs = revert_claim_pairs(reverts, claims_with_chain).drop("chain").distinct()
    return pairs.filter(F.col("revert_time") < F.col("claim_time")).select(
        "revert_id", "claim_id", "revert_time", "claim_time", _hours_between("claim_time", "revert_time").alias("lead_hours")
    )


def revert_delay_by_chain(reverts: DataFrame, claims_with_chain: DataFrame) -> DataFrame:
    """Per chain: revert-claim pairs and the mean, least and greatest delay in hours (negative if earlier)."""
    pairs = revert_claim_pairs(reverts, claims_with_chain).withColumn(
        "_delay", _hours_between("revert_time", "claim_time")
    )
    return pairs.groupBy("chain").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("_delay").alias("avg_delay_hours"),
        F.min("_delay").alias("min_delay_hours"),
        F.max("_delay").alias("max_delay_hours"),
    )


def drug_unit_price_medians(active: DataFrame, steps: int = 1000) -> DataFrame:
    """Exact median unit price per drug (mean of the two middle values for an even count).

    Rows are counted per drug and price. The prices are grouped into narrow bands, ``steps`` for each
    factor of e, and running sums over a drug's bands show which ones hold the middle positions. Only the
    prices in those are ranked, so a drug with a third of all claims ranks a thin slice of its prices.
    """
    size = F.floor(F.log1p(F.abs("unit_price") * 1e6) * steps)
    counts = active.groupBy("ndc", "unit_price").agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", F.signum("unit_price") * size)
    by_drug = Window.partitionBy("ndc")
    upto, total = F.sum("_n").over(by_drug.orderBy("_band")), F.sum("_n").over(by_drug)
    bands = counts.groupBy("ndc", "_band").agg(F.sum("_n").alias("_n")).select(
        "ndc",
        "_band",
        (upto - F.col("_n")).alias("_below"),
        upto.alias("_upto"),
        F.floor((total + 1) / 2).alias("_low"),
        (F.floor(total / 2) + 1).alias("_high"),
    )
    middle = bands.where("_below < _high and _low <= _upto").drop("_upto")
    running = F.col("_below") + F.sum("_n").over(Window.partitionBy("ndc", "_band").orderBy("unit_price"))
    ranked = counts.join(middle, ["ndc", "_band"]).select("ndc", "unit_price", "_low", "_high", "_n", running.alias("_upto"))

    def at(position: str) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_n") < F.col(position)) & (F.col(position) <= F.col("_upto")), F.col("unit_price")))

    return ranked.groupBy("ndc").agg(((at("_low") + at("_high")) / 2).alias("median_unit_price"))


def unit_price_outliers(active: DataFrame, factor: float = 5.0) -> DataFrame:
    """Active rows whose unit price exceeds ``factor`` times their drug's median (median > 0)."""
    medians = drug_unit_price_medians(active)
    joined = active.join(medians, on="ndc", how="inner")
    return joined.filter((F.col("median_unit_price") > 0) & (F.col("unit_price") > F.lit(factor) * F.col("median_unit_price"))).select(
        "claim_id",
        "ndc",
        "npi",
        "chain",
        "unit_price",
        "median_unit_price",
        (F.col("unit_price") / F.col("median_unit_price")).alias("ratio"),
    )


def late_deliveries(valid_claims_with_file_time: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivery date: claim rows delivered more than ``late_after_days`` after the fill.

    ``file_time`` is the landing time in UTC; the fill time is the canonical timestamp as an
    instant. Lag arithmetic is on epoch microseconds, independent of the session time zone.
    """
    event_us = timestamp_epoch_micros(F.col("timestamp"))
    file_us = ntz_epoch_micros(F.col("file_time"))
    lag_us = file_us - event_us
    late = valid_claims_with_file_time.select(
        F.to_date("file_time").alias("delivery_date"),
        lag_us.alias("_lag_us"),
        F.date_from_unix_date(F.floor(event_us / F.lit(MICROS_PER_DAY)).cast("int")).alias("_event_day"),
    ).filter(F.col("_lag_us") > F.lit(late_after_days * MICROS_PER_DAY))
    return late.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        (F.max("_lag_us") / F.lit(float(MICROS_PER_DAY))).alias("max_lag_days"),
        F.min("_event_day").alias("earliest_event"),
    )


def top_pharmacies_per_chain(active: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pharmacies with the highest active revenue per chain (ties by npi)."""
    per_pharmacy = (
        active.filter(F.col("chain").isNotNull())
        .groupBy("chain", "npi")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("fills"))
    )
    order = Window.partitionBy("chain").orderBy(F.col("revenue").desc(), F.col("npi").asc())
    return (
        per_pharmacy.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .filter(F.col("rank") <= n)
        .select("chain", "rank", "npi", "revenue", "fills")
    )


def chain_share_by_drug(active: DataFrame) -> DataFrame:
    """Each chain's share of a drug's active fills; a null chain is a group of its own."""
    fills = active.groupBy("ndc", "chain").agg(F.count(F.lit(1)).alias("fills"))
    total = F.sum("fills").over(Window.partitionBy("ndc"))
    return fills.select("ndc", "chain", "fills", (F.col("fills") / total).alias("share"))


def metrics_rollup(flagged: DataFrame) -> DataFrame:
    """Fills, reverted fills and active revenue per (npi, ndc), per npi, per chain and in total.

    Rows are first combined per chain, pharmacy and drug, and only those sums are expanded into the four
    levels. ``grouping_id`` names the level, so a null chain is never confused with the rolled-up rows. A row of
    zeros joins the sums so that there is a total even without any claim.
    """
    keys = ["chain", "npi", "ndc"]
    sums = flagged.groupBy(*keys).agg(*flag_metrics(revenue_name="revenue", with_avg=False))
    zeros = flagged.sparkSession.range(1).select(
        *(F.lit(None).cast(sums.schema[k].dataType).alias(k) for k in keys),
        *(F.lit(0).cast(sums.schema[c].dataType).alias(c) for c in ("fills", "reverted", "revenue")),
    )
    grouped = sums.unionByName(zeros).groupingSets([["npi", "ndc"], ["npi"], ["chain"], []], *keys).agg(
        F.grouping_id(*keys).alias("_gid"), *(F.sum(c).alias(c) for c in ("fills", "reverted", "revenue"))
    )
    level = (
        F.when(F.col("_gid") == 4, F.lit("npi_ndc"))
        .when(F.col("_gid") == 5, F.lit("npi"))
        .when(F.col("_gid") == 3, F.lit("chain"))
        .otherwise(F.lit("total"))
    )
    return grouped.where("fills > 0 or _gid = 7").select(level.alias("level"), *keys, "fills", "reverted", "revenue")


def pharmacy_price_index(active: DataFrame) -> DataFrame:
    """Each pharmacy's price level independent of its drug mix.

    For every active claim of a drug with a positive median unit price, the claim's unit price
    over that median; per pharmacy, the mean of those ratios (``index``, 1.0 = typical), the
    number of claims it covers and the distinct drugs.
    """
    medians = drug_unit_price_medians(active).filter(F.col("median_unit_price") > 0)
    ratios = active.join(medians, "ndc").select("npi", "ndc", (F.col("unit_price") / F.col("median_unit_price")).alias("_ratio"))
    return ratios.groupBy("npi").agg(
        F.count(F.lit(1)).alias("claims"), F.countDistinct("ndc").alias("drugs"), F.avg("_ratio").alias("index")
    )


def revert_delay_quantiles(reverts: DataFrame, claims_with_chain: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per chain: pairs and approximate 50th, 90th and 99th percentile hours from fill to revert.

    Same pairs as ``revert_delay_by_chain``; the quantiles come from a mergeable sketch with a
    rank error of at most 1/``accuracy`` of the chain's pairs, so one aggregation serves any
    chain size. They show how long after a fill reverts keep arriving, which is how long a
    streaming report should wait before closing a day.
    """
    pairs = revert_claim_pairs(reverts, claims_with_chain).withColumn("_delay", _hours_between("revert_time", "claim_time"))
    q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy("chain")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
        .select("chain", "pairs", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))
    )


def chain_revenue_drivers(active: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Why each chain's active revenue differs between two spans of months (first and last yyyy-MM).

    For drugs that a chain sold in both spans, the change is split into what other quantities would have brought at the old price per unit,
    and what the new price adds on the new quantity. Revenue of drugs sold in one span only is gained or lost. The parts add up to the
    change. Effects below half a cent are rounding noise and become 0.
    """
    month = F.substring("timestamp", 1, 7)
    spans = {1: month.between(*before), 2: month.between(*after)}
    sums = [F.sum(F.when(F.col("_span") == k, F.col(c))).alias(f"{c}{k}") for k in spans for c in ("price", "quantity")]
    span = F.when(spans[1], 1).when(spans[2], 2)
    drugs = active.where("chain is not null").withColumn("_span", span).where("_span is not null").groupBy("chain", "ndc").agg(*sums)
    old, new = F.col("price1") / F.col("quantity1"), F.col("price2") / F.col("quantity2")

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0.0))

    def effect(amount: Column) -> Column:
        return F.when(F.abs(total(amount)) < 0.005, 0.0).otherwise(total(amount))

    return drugs.groupBy("chain").agg(
        total(F.col("price1")).alias("revenue_before"),
        total(F.col("price2")).alias("revenue_after"),
        effect((F.col("quantity2") - F.col("quantity1")) * old).alias("volume_effect"),
        effect((new - old) * F.col("quantity2")).alias("price_effect"),
        total(F.when(F.col("price1").isNull(), F.col("price2"))).alias("gained"),
        total(F.when(F.col("price2").isNull(), F.col("price1"))).alias("lost"),
    )


def cheapest_chain_savings(active: DataFrame) -> DataFrame:
    """Per drug, what its active claims cost and what they would have cost at the cheapest chain's mean unit price.

    The cheapest chain is the one that ``reports.cheapest_chains`` lists first. Claims without a chain count as spending, but drugs with no other
    claims are left out.
    """
    chains = active.groupBy("ndc", "chain").agg(
        F.avg("unit_price").alias("unit_price"), F.count(F.lit(1)).alias("claims"), F.sum("price").alias("spend"), F.sum("quantity").alias("quantity")
    )
    cheapest = F.min(F.when(F.col("chain").isNotNull(), F.struct("unit_price", "chain"))).alias("_cheapest")
    drugs = chains.groupBy("ndc").agg(cheapest, F.sum("claims").alias("claims"), F.sum("spend").alias("spend"), F.sum("quantity").alias("quantity"))
    return drugs.where("_cheapest is not null").select(
        "ndc", "_cheapest.chain", "_cheapest.unit_price", "claims", "spend", (F.col("quantity") * F.col("_cheapest.unit_price")).alias("cheapest_spend")
    )


def pharmacy_silences(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Each listed pharmacy's longest run of days without a fill, between the first and the last day of any claim.

    The earliest of equally long runs counts. A pharmacy that fills every day has 0 silent days and no dates. Without claims there are no rows.
    """
    day = F.unix_date(F.substring("timestamp", 1, 10).cast("date"))
    days = stored(claims.select("npi", day.alias("day")).distinct())
    first, last = days.agg(F.min("day"), F.max("day")).first()
    listed = pharmacies.select("npi").distinct()
    # The days around the period close the first and the last run.
    edges = F.array(*(F.lit(d) for d in ([first - 1, last + 1] if first is not None else []))).cast("array<int>")
    marks = days.join(listed, "npi", "left_semi").unionByName(listed.select("npi", F.explode(edges).alias("day")))
    following = F.lead("day").over(Window.partitionBy("npi").orderBy("day"))
    runs = marks.withColumn("silent_days", following - F.col("day") - 1).where("silent_days is not null")
    longest = runs.groupBy("npi").agg(F.max(F.struct("silent_days", (-F.col("day")).alias("before"))).alias("run"))
    length, start = F.col("run.silent_days"), 1 - F.col("run.before")
    return longest.select(
        "npi",
        F.when(length > 0, F.date_from_unix_date(start)).alias("silent_from"),
        F.when(length > 0, F.date_from_unix_date(start + length - 1)).alias("silent_to"),
        length.cast("bigint").alias("silent_days"),
    )

"""Cheap answers for dashboards and reviews: sketches and samples.

All of these are single aggregations with mergeable partial states (HyperLogLog++, the
Greenwald-Khanna quantile summary, counts), so their cost is one scan plus a shuffle of small
per-group states, whatever the skew of the drugs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_pharmacies_per_drug(claims_with_chain: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct pharmacies per drug (HyperLogLog++ with relative std. deviation ``rsd``)."""
    return claims_with_chain.groupBy("ndc").agg(F.approx_count_distinct("npi", rsd=rsd).cast("bigint").alias("pharmacies"))


def approx_unit_price_quantiles(active: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact claim count and approximate 50th, 90th and 99th percentile unit price per drug.

    ``percentile_approx`` returns values taken from the data with a rank error of at most
    1/``accuracy`` of the group's count.
    """
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    return (
        active.groupBy("ndc")
        .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
        .select("ndc", "claims", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_frequent_quantities(active: DataFrame, min_share: float = 0.10) -> DataFrame:
    """(ndc, quantity) pairs holding at least ``min_share`` of a drug's active fills, with their share.

    Counting per pair is one partial aggregation (one pass, combined map-side); the share
    window then runs over one row per pair. The share is exact, which is within any allowed
    error of a one-pass heavy-hitter sketch.
    """
    counts = active.groupBy("ndc", "quantity").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy("ndc"))
    return counts.select("ndc", "quantity", share.alias("est_share")).filter(F.col("est_share") >= min_share)


def sampled_drug_revenue(claims_with_chain: DataFrame, reverts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Active revenue per drug estimated from an independent Bernoulli sample of rows (Horvitz-Thompson).

    Only the sampled claims are compared with the reverts.
    """
    sample = claims_with_chain.sample(withReplacement=False, fraction=fraction, seed=seed)
    sample = sample.join(reverts.select("claim_id"), "claim_id", "left_anti")
    return sample.groupBy("ndc").agg(
        F.count(F.lit(1)).alias("sampled_rows"), (F.sum("price") / F.lit(fraction)).alias("est_revenue")
    )


def stratified_claim_sample(active: DataFrame, per_drug: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``per_drug`` active rows per drug, every drug represented, rows unchanged.

    Rows are ordered per drug by a seeded hash of the whole row and the first ``per_drug`` kept;
    the key is deterministic, so a recomputed task after a lost executor picks the same rows
    (equal rows get equal keys, and either copy is the same row). Spark
    plans ``row_number() <= n`` as a partial ``WindowGroupLimit`` before the shuffle, so each
    map task forwards at most ``per_drug`` rows per drug and a huge drug never reaches one task
    whole.
    """
    columns = active.columns
    order = Window.partitionBy("ndc").orderBy(F.col("_key"))
    return (
        active.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]))
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= per_drug)
        .select(*columns)
    )

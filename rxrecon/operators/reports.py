"""The project's three reports and the tables behind them.

All reports aggregate first and rank after: partial (map-side) aggregation absorbs popular
drugs before any shuffle, and the ranking windows only ever see aggregated rows. The top-k
filters use ``row_number() <= k``, which Spark plans as a ``WindowGroupLimit`` that also runs
before the shuffle, so a drug with many chains or quantities never sends more than k rows per
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxrecon.functions import round_half_even_2

METRIC_COLUMNS = ["fills", "reverted", "avg_price", "total_price"]


def flag_metrics(revenue_name: str = "total_price", with_avg: bool = True) -> list[Column]:
    """Aggregates over flagged rows: fills, reverted, mean unit price and summed price of active rows."""
    active = ~F.col("is_reverted")
    cols = [
        F.count(F.lit(1)).alias("fills"),
        F.count(F.when(F.col("is_reverted"), F.lit(1))).alias("reverted"),
    ]
    if with_avg:
        cols.append(F.avg(F.when(active, F.col("unit_price"))).alias("avg_price"))
    cols.append(F.coalesce(F.sum(F.when(active, F.col("price"))), F.lit(0.0)).alias(revenue_name))
    return cols


def pharmacy_drug_metrics(flagged: DataFrame) -> DataFrame:
    """Fills, reverts, mean unit price and total price per (npi, ndc).

    ``fills`` counts every row, reverted ones included; ``avg_price`` is the plain mean of
    unit_price over rows not reverted (null when all are reverted); ``total_price`` sums their
    price (0.0 when none). One conditional aggregate, one shuffle on (npi, ndc).
    """
    return flagged.groupBy("npi", "ndc").agg(*flag_metrics()).select("npi", "ndc", *METRIC_COLUMNS)


def pharmacy_drug_metrics_of(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """The same report from flagged claims of any pharmacy, before chains are attached.

    Claims are combined per (npi, ndc) first, so that a busy pharmacy's rows never meet in one task; the sums of
    known pharmacies are then multiplied by their number of chains, as each claim counts once per chain.
    """
    chains = pharmacies.groupBy("npi").agg(F.count(F.lit(1)).alias("_chains"))
    metrics = pharmacy_drug_metrics(claims).join(chains, "npi")
    times = {c: (F.col(c) * F.col("_chains")).alias(c) for c in ("fills", "reverted", "total_price")}
    return metrics.select("npi", "ndc", *(times.get(c, F.col(c)) for c in METRIC_COLUMNS))


def metrics_without_reverts(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """The main report when no revert is supplied: every row counts as active."""
    return pharmacy_drug_metrics_of(claims.withColumn("is_reverted", F.lit(False)), pharmacies)


def metrics_by(flagged: DataFrame, *keys: str) -> DataFrame:
    """The pharmacy_drug_metrics measures for any grouping of flagged rows."""
    return flagged.groupBy(*keys).agg(*flag_metrics()).select(*keys, *METRIC_COLUMNS)


def chain_drug_prices(active: DataFrame) -> DataFrame:
    """Rows and mean unit price per (ndc, chain) of active claims with a chain, unrounded."""
    return (
        active.filter(F.col("chain").isNotNull())
        .groupBy("ndc", "chain")
        .agg(F.count(F.lit(1)).alias("claims"), F.avg("unit_price").alias("avg_price"))
    )


def _ranked_chains(prices: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("ndc").orderBy(F.col("avg_price").asc(), F.col("chain").asc())
    return (
        prices.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= n)
        .select(
            "ndc",
            (F.col("_rank") - 1).cast("bigint").alias("position"),
            F.col("chain").alias("name"),
            round_half_even_2(F.col("avg_price")).alias("avg_price"),
        )
    )


def cheapest_chains_flat(active: DataFrame, n: int = 2) -> DataFrame:
    """One row per drug and rank of the cheapest chains: ndc, position (0 = cheapest), name, avg_price."""
    return _ranked_chains(chain_drug_prices(active), n)


def cheapest_chains(active: DataFrame, n: int = 2) -> DataFrame:
    """For each drug, the ``n`` chains with the lowest mean unit price, as a nested list.

    Chains rank on the unrounded mean, equal means by chain name in code-point order; the
    shown price is rounded to two decimals from its exact binary value. Null chains are left
    out; drugs without a chain-bearing active claim are absent.
    """
    return cheapest_of_prices(chain_drug_prices(active), n)


def cheapest_of_prices(prices: DataFrame, n: int = 2) -> DataFrame:
    """The same report from each drug's and chain's mean unit price (ndc, chain, avg_price)."""
    ranked = _ranked_chains(prices, n)
    entries = F.sort_array(F.collect_list(F.struct("position", "name", "avg_price")))
    return ranked.groupBy("ndc").agg(
        F.transform(entries, lambda e: F.struct(e["name"].alias("name"), e["avg_price"].alias("avg_price"))).alias("chain")
    )


def quantity_counts(active: DataFrame) -> DataFrame:
    """Number of active rows per (ndc, quantity); quantities compare as numbers."""
    return active.groupBy("ndc", "quantity").agg(F.count(F.lit(1)).alias("claims"))


def _ranked_quantities(active: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("ndc").orderBy(F.col("claims").desc(), F.col("quantity").asc())
    return (
        quantity_counts(active)
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= k)
        .select("ndc", (F.col("_rank") - 1).cast("bigint").alias("position"), "quantity")
    )


def common_quantities_flat(active: DataFrame, k: int = 5) -> DataFrame:
    """One row per drug and rank of its most common quantities: ndc, position (0 = most frequent), quantity."""
    return _ranked_quantities(active, k)


def common_quantities(active: DataFrame, k: int = 5) -> DataFrame:
    """For each drug, its ``k`` most dispensed quantities, most frequent first, smaller first on ties."""
    ranked = _ranked_quantities(active, k)
    entries = F.sort_array(F.collect_list(F.struct("position", "quantity")))
    return ranked.groupBy("ndc").agg(entries.getField("quantity").alias("most_prescribed_quantity"))

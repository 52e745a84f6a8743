"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxrecon.llm.frames import checkpointed


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest of the node and all its others.

    The minimum is combined before it is shuffled and joined back, so a node with very many
    neighbours is a skewed join partition that adaptive execution can split.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links``: two columns of one orderable type.

    The component is named by its smallest node. Links to itself, repeated links and links that hold
    a null are ignored. Each round points a node's larger neighbours, then its smaller ones, at the
    smallest node it knows; the number of rounds grows with the logarithm of the graph's
    diameter. Links stay distributed, and each round is checkpointed.
    """
    first, second = links.columns
    links = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    edges = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _to_smallest(larger.where("node <> other").distinct())
        kept = smaller.select("node", F.col("least").alias("other")).unionByName(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        edges = checkpointed(kept.where("node <> other").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())

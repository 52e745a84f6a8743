"""Data-quality audits: stage counts, duplicates, dimension anomalies and restatements."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rxrecon.operators import cleaning, reconcile
from rxrecon.session import stored


def stage_counts(
    raw_pharmacies: DataFrame, raw_claims: DataFrame, raw_reverts: DataFrame, claims: DataFrame | None = None
) -> DataFrame:
    """Row counts at each cleaning and reconciliation stage, in seven aggregations.

    Raw row counts need no parsing; valid rows of each event input come from one pass each;
    joined and active claims from one pass over the flagged claims; matched reverts and the two
    pharmacy counts from one aggregation each. ``claims`` may pass the claim_id and npi
    of the cleaned claims already computed, so that validation is not repeated per count.
    """
    pharmacies = cleaning.clean_pharmacies(raw_pharmacies)
    claims = (cleaning.clean_claims(raw_claims) if claims is None else claims).select("claim_id", "npi")
    reverts = cleaning.clean_reverts(raw_reverts)
    flagged = reconcile.flag_reverted(claims, reverts).join(pharmacies, "npi")

    def pairs(df: DataFrame, *named: tuple[str, object]) -> DataFrame:
        counts = df.agg(*[F.count(expr).alias(name) for name, expr in named])
        stack = ", ".join(f"'{name}', {name}" for name, _ in named)
        return counts.selectExpr(f"stack({len(named)}, {stack}) AS (stage, row_count)")

    parts = [
        pairs(raw_pharmacies, ("pharmacy_rows", F.lit(1))),
        pairs(pharmacies, ("pharmacies", F.lit(1))),
        pairs(raw_claims, ("claim_rows", F.lit(1))),
        pairs(claims, ("claims_valid", F.lit(1))),
        pairs(flagged, ("claims_joined", F.lit(1)), ("claims_active", F.when(~F.col("is_reverted"), F.lit(1)))),
        pairs(cleaning.revert_validity(raw_reverts), ("revert_rows", F.lit(1)), ("reverts_valid", F.when(F.col("valid"), F.lit(1)))),
        pairs(reconcile.match_reverts(reverts, flagged.drop("is_reverted")), ("reverts_matched", F.lit(1))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("stage", F.col("row_count").cast("bigint"))


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids on two or more valid rows: copies, and distinct (ndc, npi, quantity, price, timestamp) variants.

    Counting variants as a two-level aggregation keeps a heavily repeated id from landing in one
    task as a distinct-set: rows are first reduced per (id, variant), then per id.
    """
    per_variant = claims.groupBy("claim_id", "ndc", "npi", "quantity", "price", "timestamp").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        per_variant.groupBy("claim_id")
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("copies") >= 2)
        .select("claim_id", F.col("copies").cast("bigint"), F.col("variants").cast("bigint"))
    )


def multi_chain_pharmacies(pharmacies: DataFrame) -> DataFrame:
    """Pharmacies with two or more (npi, chain) rows, with the sorted non-null chain names."""
    return (
        pharmacies.groupBy("npi")
        .agg(F.count(F.lit(1)).alias("chains"), F.sort_array(F.collect_list("chain")).alias("chain_names"))
        .filter(F.col("chains") >= 2)
    )


def fold_name(name: str | None) -> str | None:
    """NFKC-normalised, case-folded text with white-space runs made one space and ends trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return re.sub(r"\s+", " ", folded).strip()


def _fold_names_udf():
    """A pandas UDF that applies ``fold_name`` to an Arrow batch of names."""

    def fold_batch(names: pd.Series) -> pd.Series:
        return names.map(fold_name)

    return F.pandas_udf(fold_batch, StringType())


def chain_name_variants(pharmacies: DataFrame) -> DataFrame:
    """Folded chain names shared by two or more distinct exact names.

    Spark has no Unicode normalisation function, so folding is a small pandas UDF; it runs on
    the distinct chain names only, after a shuffle-reduced ``distinct``.
    """
    names = pharmacies.filter(F.col("chain").isNotNull()).select("npi", "chain")
    folded = names.select("chain").distinct().withColumn("folded", _fold_names_udf()(F.col("chain")))
    per_name = names.join(folded, on="chain", how="inner")
    return (
        per_name.groupBy("folded")
        .agg(
            F.sort_array(F.collect_set("chain")).alias("names"),
            F.countDistinct("npi").alias("pharmacies"),
        )
        .filter(F.size("names") >= 2)
        .select("folded", "names", "pharmacies")
    )


def ndc_format_issues(claims: DataFrame) -> DataFrame:
    """Drug codes on valid claims that are not eleven ASCII digits, with a digits-only repair."""
    bad = claims.filter(~F.col("ndc").rlike(r"^[0-9]{11}\z"))
    counted = bad.groupBy("ndc").agg(F.count(F.lit(1)).alias("claims"))
    digits = F.regexp_replace("ndc", "[^0-9]", "")
    return counted.select(
        "ndc", "claims", F.when(F.length(digits) < 11, F.lpad(digits, 11, "0")).otherwise(digits).alias("digits")
    )


def metrics_restatements(then: DataFrame, now: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """(npi, ndc) groups whose fills, reverted or total price changed between two metric snapshots.

    A side without the group counts zero fills, zero reverted and 0.0 total. Both inputs are
    aggregated reports, so the full outer join runs over one row per group.
    """
    a = then.select("npi", "ndc", F.col("fills").alias("fills_then"), F.col("reverted").alias("reverted_then"), F.col("total_price").alias("total_then"))
    b = now.select("npi", "ndc", F.col("fills").alias("fills_now"), F.col("reverted").alias("reverted_now"), F.col("total_price").alias("total_now"))
    joined = a.join(b, on=["npi", "ndc"], how="full_outer").select(
        "npi",
        "ndc",
        F.coalesce("fills_then", F.lit(0)).cast("bigint").alias("fills_then"),
        F.coalesce("fills_now", F.lit(0)).cast("bigint").alias("fills_now"),
        F.coalesce("reverted_then", F.lit(0)).cast("bigint").alias("reverted_then"),
        F.coalesce("reverted_now", F.lit(0)).cast("bigint").alias("reverted_now"),
        F.coalesce("total_then", F.lit(0.0)).alias("total_then"),
        F.coalesce("total_now", F.lit(0.0)).alias("total_now"),
    )
    scale = F.greatest(F.abs("total_then"), F.abs("total_now"))
    totals_differ = F.abs(F.col("total_then") - F.col("total_now")) > F.lit(rel_tol) * scale
    changed = (F.col("fills_then") != F.col("fills_now")) | (F.col("reverted_then") != F.col("reverted_now")) | totals_differ
    return joined.filter(changed)


# Listed ids of at most this many characters are found by leaving characters out, longer ones by their parts.
SHORT_ID = 20


def _without_up_to_two(column: str) -> Column:
    """All different texts that remain when none, one or two characters of ``column`` are left out."""
    once = "transform(sequence(1, greatest(length({0}), 1)), {1} -> concat(substring({0}, 1, {1} - 1), substring({0}, {1} + 1)))"
    shorter = once.format(column, "i")
    return F.expr(f"array_distinct(concat(array({column}), {shorter}, flatten(transform({shorter}, t -> {once.format('t', 'j')}))))")


def similar_ids(wanted: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs (npi, suggested_npi) to compare, among them all within two typing errors; a pair may repeat.

    Two ids within two errors become equal when up to two characters of each are left out. Few other ids do, however many there are, but the
    number of such texts grows with the square of an id's length. So a listed id of more than SHORT_ID characters is cut into three parts instead:
    two errors leave one part whole, moved by two places at most, and parts of that length are rarely shared.
    """
    rest = wanted.where(F.length("npi") <= SHORT_ID + 2).select("npi", F.explode(_without_up_to_two("npi")).alias("rest"))
    short = listed.where(F.length("npi") <= SHORT_ID).select(F.col("npi").alias("suggested_npi"), F.explode(_without_up_to_two("npi")).alias("rest"))
    part = "substring(npi, {0} + 1, (i + 1) * m div 3 - i * m div 3)"
    parts = F.expr(f"transform(sequence(0, 2), i -> struct(m, i, {part.format('i * m div 3')} AS part))")
    moved = F.expr(
        "array_distinct(flatten(transform(sequence(greatest(length(npi) - 2, 0), length(npi) + 2), m -> flatten(transform(sequence(0, 2), i -> "
        "transform(filter(sequence(i * m div 3 - 2, i * m div 3 + 2), at -> at >= 0 AND at + (i + 1) * m div 3 - i * m div 3 <= length(npi)), "
        f"at -> struct(m, i, {part.format('at')} AS part)))))))"
    )
    long = listed.where(F.length("npi") > SHORT_ID).withColumn("m", F.length("npi"))
    long = long.select(F.col("npi").alias("suggested_npi"), F.inline(parts).alias("m", "i", "part"))
    places = wanted.where(F.length("npi") > SHORT_ID - 2).select("npi", F.inline(moved).alias("m", "i", "part"))
    return rest.join(short, "rest").drop("rest").unionByName(places.join(long, ["m", "i", "part"]).drop("m", "i", "part"))


def pharmacy_id_suggestions(unknown: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """For each pharmacy id of the ``unknown`` claims, the nearest listed ids within two typing errors (inserted, deleted or replaced characters).

    Ids of any length are found. The unknown ids are counted once and stored, as they are read several times.
    """
    wanted = stored(unknown.groupBy("npi").agg(F.count(F.lit(1)).alias("claims")))
    near = similar_ids(wanted.select("npi"), pharmacies.select("npi").distinct())
    found = near.select("npi", "suggested_npi", F.levenshtein("npi", "suggested_npi", 2).alias("distance")).where("distance >= 0").distinct()
    nearest = F.min("distance").over(Window.partitionBy("npi"))
    best = found.withColumn("_nearest", nearest).where("distance = _nearest").drop("_nearest")
    return best.join(wanted, "npi").select("npi", "suggested_npi", "distance", "claims")

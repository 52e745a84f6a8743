"""Reconciliation of claims with the pharmacy dimension and with reverts.

Plan shape. The revert flag depends only on ``claim_id``, so claims are flagged first (one
shuffle on ``claim_id`` against the *distinct* revert ids) and the chain is attached after. The
pharmacy dimension is joined without a hint: adaptive execution broadcasts it when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
shuffled join with skew splitting, so the broadcast never grows unchecked with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxrecon.operators.key_filters import mark_possible
from rxrecon.schemas import CLAIM_CHAIN_COLUMNS, CLAIM_COLUMNS


def attach_chain(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claims of known pharmacies with each pharmacy's chain (claims_with_chain).

    An exact inner join on ``npi``: a pharmacy under k chains yields k rows per claim row, and
    a claim of an unknown pharmacy drops. Extra claim columns are kept before ``chain``.
    """
    extra = [c for c in claims.columns if c not in CLAIM_COLUMNS]
    joined = claims.join(pharmacies.select("npi", "chain"), on="npi", how="inner")
    return joined.select(*CLAIM_COLUMNS, "chain", *extra)


def revert_ids(reverts: DataFrame) -> DataFrame:
    """Distinct claim ids that at least one valid revert cancels."""
    return reverts.select("claim_id").distinct()


def flag_reverted(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """``claims`` plus ``is_reverted``: true when some revert has exactly the row's claim_id.

    Several reverts of one claim give one flag per claim row; timestamps are not compared.
    """
    flags = revert_ids(reverts).withColumn("_reverted", F.lit(True))
    flagged = claims.join(flags, on="claim_id", how="left")
    return flagged.select(*claims.columns, F.coalesce(F.col("_reverted"), F.lit(False)).alias("is_reverted"))


def flag_few_reverted(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """``flag_reverted`` where few claims are reverted: only claims that may be are shuffled to find out. Reads ``claims`` twice."""
    marked = mark_possible(claims, reverts, ["claim_id"])
    active = marked.where("not _possible").select(*claims.columns, F.lit(False).alias("is_reverted"))
    return active.unionByName(flag_reverted(marked.where("_possible").drop("_possible"), reverts))


def flagged_claims(claims: DataFrame, pharmacies: DataFrame, reverts: DataFrame) -> DataFrame:
    """Every claims_with_chain row with its ``is_reverted`` flag."""
    flagged = flag_reverted(claims, reverts)
    with_chain = attach_chain(flagged, pharmacies)
    extra = [c for c in flagged.columns if c not in CLAIM_COLUMNS and c != "is_reverted"]
    return with_chain.select(*CLAIM_CHAIN_COLUMNS, "is_reverted", *extra)


def active_claims(flagged: DataFrame) -> DataFrame:
    """Flagged rows that no valid revert cancels, without the flag."""
    return flagged.filter(~F.col("is_reverted")).drop("is_reverted")


def match_reverts(reverts: DataFrame, claims_with_chain: DataFrame) -> DataFrame:
    """Valid reverts of kept claims with that claim's npi and chain (matched_reverts).

    Joins each revert to the distinct (claim_id, npi, chain) triples of the kept claims, so two
    reverts of a claim both stay and a claim kept under two chains gives one row per triple.
    """
    triples = claims_with_chain.select("claim_id", "npi", "chain").distinct()
    return reverts.select("id", "claim_id", "timestamp").join(triples, on="claim_id", how="inner").select(
        "id", "claim_id", "timestamp", "npi", "chain"
    )


def unknown_pharmacy_claims(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Valid claims whose npi matches no pharmacy, compared exactly; repeats stay."""
    return claims.join(pharmacies.select("npi"), on="npi", how="left_anti").select(*claims.columns)


def orphan_reverts(reverts: DataFrame, claims_with_chain: DataFrame) -> DataFrame:
    """Valid reverts whose claim_id equals no kept claim's id; repeats stay."""
    kept = claims_with_chain.select("claim_id")
    return reverts.join(kept, on="claim_id", how="left_anti").select(*reverts.columns)

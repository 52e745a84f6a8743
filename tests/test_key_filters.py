"""Filtering rows by a bitmap of keys before an exact join. All rows are made up."""

from __future__ import annotations

from rxrecon.operators.key_filters import possible_matches


def test_every_match_passes_and_few_others_do(spark):
    rows = spark.range(200_000).selectExpr("concat('c', id) AS claim_id", "id")
    wanted = spark.range(0, 200_000, 50).selectExpr("concat('c', id) AS claim_id")
    kept = {r.id for r in possible_matches(rows, wanted, ["claim_id"]).collect()}
    assert kept >= set(range(0, 200_000, 50))
    assert len(kept) < 20_000
    assert possible_matches(rows, wanted.limit(0), ["claim_id"]).isEmpty()

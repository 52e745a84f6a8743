"""Reports on made-up claims where one drug, one pharmacy and one claim id each hold a third of the rows."""

from __future__ import annotations

import random

import pytest

from rxrecon import schemas
from rxrecon.operators import analytics, cleaning, reconcile, reports


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows for the test: hot drug "00000000001", hot pharmacy "1", hot claim id "dup".
    rng = random.Random(5)
    rows = []
    for i in range(9000):
        hot = i % 3
        ndc = "00000000001" if hot == 0 else f"{rng.randrange(2, 40):011d}"
        npi = "1" if hot == 1 else str(rng.randrange(2, 30))
        cid = "dup" if hot == 2 else f"c{i}"
        qty = rng.choice(["30", "60", "90", " 30", "3.0e1", "0", "x"])
        price = rng.choice(["12.50", "0", "7.25", "-1", "100"])
        rows.append((cid, ndc, npi, qty, price, "2024-03-01T10:00:00", None, "claims/a.json", None))
    raw = spark.createDataFrame(rows, schemas.RAW_CLAIMS).repartition(16)
    pharmacies = spark.createDataFrame([(str(i), f"chain{i % 4}") for i in range(1, 30)] + [("1", "chain9")], "id string, chain string")
    reverts = spark.createDataFrame([("r1", "dup", "2024-03-02", "reverts/a.json", None), ("r2", "c5", "2024-03-02", "reverts/a.json", None)], schemas.RAW_REVERTS)
    claims = cleaning.clean_claims(raw)
    flagged = reconcile.flagged_claims(claims, cleaning.clean_pharmacies(pharmacies), cleaning.clean_reverts(reverts))
    return flagged, flagged.toPandas()


def test_metrics_on_skewed_input(skewed):
    flagged, pdf = skewed
    got = {(r.npi, r.ndc): r for r in reports.pharmacy_drug_metrics(flagged).collect()}
    for (npi, ndc), g in pdf.groupby(["npi", "ndc"]):
        active = g[~g.is_reverted]
        r = got[(npi, ndc)]
        assert r.fills == len(g) and r.reverted == int(g.is_reverted.sum())
        assert r.total_price == pytest.approx(active.price.sum(), rel=1e-9, abs=1e-9)
        if len(active):
            assert r.avg_price == pytest.approx(active.unit_price.mean(), rel=1e-9)
        else:
            assert r.avg_price is None
    assert len(got) == pdf.groupby(["npi", "ndc"]).ngroups


def test_quantities_and_medians_on_skewed_input(skewed):
    flagged, pdf = skewed
    active_df = reconcile.active_claims(flagged)
    active = pdf[~pdf.is_reverted]
    got = {r.ndc: list(r.most_prescribed_quantity) for r in reports.common_quantities(active_df).collect()}
    for ndc, g in active.groupby("ndc"):
        counts = g.groupby("quantity").size().reset_index(name="n").sort_values(["n", "quantity"], ascending=[False, True])
        assert got[ndc] == list(counts.quantity[:5])
    medians = {r.ndc: r.median_unit_price for r in analytics.drug_unit_price_medians(active_df).collect()}
    expected = active.groupby("ndc").unit_price.median()
    assert medians == pytest.approx(expected.to_dict(), rel=1e-12)


def test_hot_groups_are_combined_map_side(spark, skewed):
    flagged, _ = skewed
    plan = reports.pharmacy_drug_metrics(flagged)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan

"""Jobs without exact SQL: checked against brute force, their error bounds or held-out accuracy."""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxrecon import queries
from rxrecon.operators import audits, models


@pytest.fixture(scope="module")
def active_pdf(spark, sf_small):
    return queries.active_claims(spark, sf_small).toPandas()


def test_chain_price_effects_match_dense_least_squares(spark, sf_small, active_pdf):
    rows = active_pdf[active_pdf.chain.notna() & (active_pdf.unit_price > 0)]
    drugs = {k: i for i, k in enumerate(sorted(rows.ndc.unique()))}
    chains = {k: i for i, k in enumerate(sorted(rows.chain.unique()))}
    x = np.zeros((len(rows), len(drugs) + len(chains)))
    x[np.arange(len(rows)), rows.ndc.map(drugs).values] = 1
    x[np.arange(len(rows)), len(drugs) + rows.chain.map(chains).values] = 1
    solution = np.linalg.lstsq(x, np.log(rows.unit_price.values), rcond=None)[0][len(drugs):]
    expected = solution - solution.mean()
    got = {r.chain: r for r in queries.chain_price_effects(spark, sf_small).collect()}
    assert set(got) == set(chains)
    for chain, i in chains.items():
        assert got[chain].effect == pytest.approx(expected[i], abs=1e-9)
        assert got[chain].factor == pytest.approx(math.exp(expected[i]), rel=1e-9)
        assert got[chain].claims == int((rows.chain == chain).sum())


def test_revert_risk_scores_rank_holdout_reverts(spark, sf_small):
    model = queries.revert_risk_model(spark, sf_small)
    assert model.holdout_auc >= 0.60
    scores = model.scores
    assert scores.groupBy("claim_id", "npi", "chain").count().filter("count > 1").count() == 0
    assert scores.filter("score < 0 or score > 1").count() == 0


def test_equal_training_claims_are_combined_by_range(spark):
    rows = [(float(i % 500), i % 4 == 0, float(i % 2)) for i in range(4000)] + [(None, True, 1.0)]
    claims = models.in_ranges(spark.createDataFrame(rows, "quantity double, is_train boolean, label double"), ["quantity"])
    combined = models.combined_claims(claims, ["quantity"]).collect()
    assert sum(r.claims for r in combined) == len(rows)
    assert len(combined) <= 2 * models.RANGES + 1


def test_approx_pharmacies_within_error(spark, sf_small):
    rows = queries.claims_with_chain(spark, sf_small).groupBy("ndc").agg(F.countDistinct("npi").alias("n")).collect()
    exact = {r.ndc: r.n for r in rows}
    approx = {r.ndc: r.pharmacies for r in queries.approx_pharmacies_per_drug(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    for ndc, n in exact.items():
        assert abs(approx[ndc] - n) <= max(0.08 * n, 2)


def test_approx_quantiles_within_rank_error(spark, sf_small, active_pdf):
    groups = {k: np.sort(g.unit_price.values) for k, g in active_pdf.groupby("ndc")}
    for r in queries.approx_unit_price_quantiles(spark, sf_small).collect():
        values = groups[r.ndc]
        assert r.claims == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = np.searchsorted(values, v, side="left") / len(values)
            upto = np.searchsorted(values, v, side="right") / len(values)
            assert below <= q + 0.01 and upto >= q - 0.01


def test_frequent_quantities_are_exactly_the_heavy_pairs(spark, sf_small, active_pdf):
    counts = active_pdf.groupby(["ndc", "quantity"]).size()
    shares = counts / counts.groupby(level=0).transform("sum")
    expected = {k: v for k, v in shares.items() if v >= 0.10}
    got = {(r.ndc, r.quantity): r.est_share for r in queries.approx_frequent_quantities(spark, sf_small).collect()}
    assert set(got) == set(expected)
    for key, share in expected.items():
        assert abs(got[key] - share) <= 0.01


def test_sampled_revenue_is_nonnegative_and_sampled(spark, sf_small, active_pdf):
    rows = queries.sampled_drug_revenue(spark, sf_small).collect()
    assert rows and all(r.est_revenue >= 0 and r.sampled_rows >= 1 for r in rows)
    total = sum(r.sampled_rows for r in rows)
    assert abs(total - 0.01 * len(active_pdf)) <= 5 * math.sqrt(0.01 * len(active_pdf))


def test_stratified_sample_takes_min_n_100_rows_per_drug(spark, sf_small, active_pdf):
    sample = queries.stratified_claim_sample(spark, sf_small).toPandas()
    sizes = sample.groupby("ndc").size()
    expected = active_pdf.groupby("ndc").size().clip(upper=100)
    assert sizes.sort_index().equals(expected.sort_index())
    key = list(active_pdf.columns)
    available = active_pdf.fillna({"chain": "<null>"}).value_counts(subset=key)
    taken = sample.fillna({"chain": "<null>"}).value_counts(subset=key)
    assert all(taken[k] <= available[k] for k in taken.index)


def _fold(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()


def test_chain_name_variants_match_brute_force(spark, sf_small):
    pairs = queries.clean_pharmacies(spark, sf_small).toPandas().dropna(subset=["chain"])
    pairs["folded"] = pairs.chain.map(_fold)
    expected = {}
    for folded, group in pairs.groupby("folded"):
        names = sorted(group.chain.unique())
        if len(names) >= 2:
            expected[folded] = (names, group.npi.nunique())
    got = {r.folded: (list(r.names), r.pharmacies) for r in queries.chain_name_variants(spark, sf_small).collect()}
    assert got == expected


def test_fold_name_rules():
    # Made-up chain spellings for the test.
    assert audits.fold_name("Oak  Pharmacy ") == "oak pharmacy"
    assert audits.fold_name("STRASSE") == audits.fold_name("straße")
    assert audits.fold_name("ＡBC") == "abc"


@pytest.mark.parametrize("steps", [1000, 20, 1])
def test_drug_medians_are_exact(spark, sf_small, active_pdf, steps):
    from rxrecon.operators import analytics

    expected = active_pdf.groupby("ndc").unit_price.median().to_dict()
    active = queries.active_claims(spark, sf_small)
    got = {r.ndc: r.median_unit_price for r in analytics.drug_unit_price_medians(active, steps).collect()}
    assert set(got) == set(expected)
    for ndc, median in expected.items():
        assert got[ndc] == pytest.approx(median, rel=1e-12, abs=1e-12)


def test_drug_medians_on_made_up_rows(spark):
    from rxrecon.operators import analytics

    rows = [("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 5.0), ("b", 1.0), ("b", 1.0), ("b", 7.0), ("c", 4.0)]
    rows += [("d", float(i % 10)) for i in range(1001)]
    rows += [("e", -4.0), ("e", -2.0), ("e", 0.0), ("f", 1e-9), ("f", 1e300), ("f", float("inf"))]
    df = spark.createDataFrame(rows, "ndc string, unit_price double")
    got = {r.ndc: r.median_unit_price for r in analytics.drug_unit_price_medians(df).collect()}
    assert got == {"a": 2.0, "b": 3.0, "c": 4.0, "d": 4.0, "e": -2.0, "f": 1e300}


def test_revert_delay_quantiles_within_rank_error(spark, sf_small):
    from rxrecon.operators import analytics

    reverts = queries.clean_reverts(spark, sf_small)
    kept = queries.claims_with_chain(spark, sf_small)
    pairs = analytics.revert_claim_pairs(reverts, kept).select(
        F.coalesce("chain", F.lit("<null>")).alias("chain"),
        ((F.unix_micros("revert_time") - F.unix_micros("claim_time")) / 3.6e9).alias("delay"),
    ).toPandas()
    groups = {k: np.sort(g.delay.values) for k, g in pairs.groupby("chain")}
    rows = analytics.revert_delay_quantiles(reverts, kept).collect()
    assert {r.chain or "<null>" for r in rows} == set(groups)
    for r in rows:
        values = groups[r.chain or "<null>"]
        assert r.pairs == len(values)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert np.isclose(values, v, rtol=0, atol=1e-9).any()
            below = np.searchsorted(values, v - 1e-9, side="left") / len(values)
            upto = np.searchsorted(values, v + 1e-9, side="right") / len(values)
            assert below <= q + 0.01 and upto >= q - 0.01

"""Withdrawals, claim history, monthly accounts and report comparison on small deliveries made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from rxrecon import schemas
from rxrecon.operators import analytics, cleaning, monthly, reconcile
from rxrecon.plans import report_job
from rxrecon.plans.incremental import ClaimFileLoader, ClaimHistory
from rxrecon.plans.maintained_reports import MaintainedReports
from rxrecon.plans.report_diff import diff_reports
from tests.conftest import assert_same_rows


def claims_of(spark, rows):
    """Raw claims from (id, ndc, npi, quantity, price, timestamp, day of January 2024 on which it was delivered)."""
    data = [(*r[:6], None, f"claims/{r[6]}.json", dt.datetime(2024, 1, 1, 5) + dt.timedelta(days=r[6] - 1)) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_CLAIMS)


DELIVERIES = [
    ("c1", "d1", "1", "10", "20", "2024-01-01", 1),
    ("c2", "d1", "1", "10", "30", "2024-01-01", 2),
    ("c2", "d1", "1", "10", "30", "2024-01-01", 3),  # the same claim, sent again on another day
    ("c3", "d2", "1", "5", "5", "2024-01-02", 2),  # the only claim of its drug
    ("c4", "d1", "2", "4", "8", "2024-01-02", 1),
    ("c5", "d3", "2", "4", "8", "2024-01-03", 3),
    ("c6", "d1", "2", "x", "8", "2024-01-03", 2),  # invalid
]


@pytest.fixture
def dimensions(spark):
    pharmacies = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", None)], schemas.PHARMACIES)
    reverts = spark.createDataFrame([("r1", "c2", "2024-02-01T00:00:00"), ("r2", "c3", "2024-01-02T00:00:00")], schemas.REVERTS)
    return pharmacies, reverts


def reports_of(spark, kept):
    return {name: kept.read(name).collect() for name in report_job.REPORT_NAMES}


def rebuilt(spark, raw, dimensions, outdir):
    loader = ClaimFileLoader(spark, f"{outdir}/claims")
    loader.load(raw)
    kept = MaintainedReports(spark, loader, f"{outdir}/reports")
    kept.refresh(*dimensions)
    return reports_of(spark, kept)


def test_withdrawn_files_leave_all_reports_and_come_back(spark, tmp_path, dimensions):
    raw = claims_of(spark, DELIVERIES)
    loader = ClaimFileLoader(spark, str(tmp_path / "claims"))
    kept = MaintainedReports(spark, loader, str(tmp_path / "reports"))
    assert not kept.refresh(*dimensions)
    loader.load(raw)
    assert kept.refresh(*dimensions) and not kept.refresh(*dimensions)
    before = reports_of(spark, kept)

    second = F.dayofmonth("file_time") == 2
    assert loader.withdraw(second)
    assert kept.refresh(*dimensions)
    after = reports_of(spark, kept)
    want = rebuilt(spark, raw.where(~second), dimensions, tmp_path / "rebuilt")
    for name in after:
        assert_same_rows(after[name], want[name])
    assert {r.ndc for r in after["metrics_by_npi_ndc"]} == {"d1", "d3"}
    assert loader.quarantine().count() == 0

    assert loader.withdraw(second) is None and loader.withdraw(F.dayofmonth("file_time") == 20) is None
    assert not kept.refresh(*dimensions)

    assert loader.load(raw) and loader.load(raw) is None  # only the withdrawn files are new
    assert kept.refresh(*dimensions)
    restored = reports_of(spark, kept)
    for name in restored:
        assert_same_rows(restored[name], before[name])


def test_kept_reports_and_claims_are_stored_compressed(spark, tmp_path, dimensions):
    rebuilt(spark, claims_of(spark, DELIVERIES), dimensions, tmp_path)
    parts = [p.name for name in report_job.REPORT_NAMES for p in (tmp_path / "reports" / name).glob("version-*/part-*")]
    assert parts and all(p.endswith(".json.gz") for p in parts)
    assert all(p.name.endswith(".zstd.parquet") for p in (tmp_path / "claims" / "rows").glob("load_id=*/part-*"))


def test_few_reverted_claims_are_flagged_like_many(spark, dimensions):
    claims = cleaning.clean_claims(claims_of(spark, DELIVERIES))
    claims = claims.unionByName(claims.limit(1).withColumn("claim_id", F.lit(None).cast("string")))
    assert_same_rows(reconcile.flag_few_reverted(claims, dimensions[1]).collect(), reconcile.flag_reverted(claims, dimensions[1]).collect())


def test_a_refresh_that_stopped_is_repeated(spark, tmp_path, dimensions, monkeypatch):
    raw = claims_of(spark, DELIVERIES)
    loader = ClaimFileLoader(spark, str(tmp_path / "claims"))
    kept = MaintainedReports(spark, loader, str(tmp_path / "reports"))
    loader.load(raw)
    kept.refresh(*dimensions)
    loader.withdraw(F.dayofmonth("file_time") == 1)
    from rxrecon.plans import maintained_reports

    write = maintained_reports.sinks.write_json_report

    def fails_on_the_second(df, path, *args):
        if "top2" in path:
            raise RuntimeError("stopped")
        write(df, path, *args)

    monkeypatch.setattr(maintained_reports.sinks, "write_json_report", fails_on_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        kept.refresh(*dimensions)
    monkeypatch.undo()
    assert kept.refresh(*dimensions)
    want = rebuilt(spark, raw.where("dayofmonth(file_time) <> 1"), dimensions, tmp_path / "rebuilt")
    for name, rows in reports_of(spark, kept).items():
        assert_same_rows(rows, want[name])


def test_history_does_not_depend_on_batches_or_their_order(spark, tmp_path):
    rows = [
        ("c1", "d", "1", "1", "5", "2024-01-01", 1),
        ("c1", "d", "1", "1", "5.0", "2024-01-01", 2),  # the same number
        ("c1", "d", "1", "1", "7", "2024-01-01", 3),
        ("c1", "d", "1", "1", "6", "2024-01-01", 3),  # less than the row above, so it does not count
        ("c1", "d", "1", "1", "5", "2024-01-01", 4),  # back to the first content: a version of its own
        ("c2", "d", "1", "1", "5", "2024-01-01", 4),
        ("c2", "d", "1", "0", "5", "2024-01-01", 5),  # invalid
    ]
    day = {n: dt.datetime(2024, 1, n, 5) for n in range(1, 6)}
    content = ("d", "1", 1.0)
    want = [
        ("c1", 1, *content, 5.0, "2024-01-01T00:00:00", day[1], day[3]),
        ("c1", 2, *content, 7.0, "2024-01-01T00:00:00", day[3], day[4]),
        ("c1", 3, *content, 5.0, "2024-01-01T00:00:00", day[4], None),
        ("c2", 1, *content, 5.0, "2024-01-01T00:00:00", day[4], None),
    ]
    splits = [[rows], [rows[3:], rows[:3], rows[3:]], [rows[1::2], rows[::2]]]
    for i, batches in enumerate(splits):
        history = ClaimHistory(spark, str(tmp_path / str(i)), compact_every=2)
        assert history.table().collect() == []
        for batch in batches:
            history.merge(claims_of(spark, batch), commit=False)  # as if stopped before the commit
            history.merge(claims_of(spark, batch))
        assert_same_rows(history.table().collect(), want)


def test_last_balance_is_the_pharmacy_total(spark, dimensions):
    pharmacies, reverts = dimensions
    claims = cleaning.clean_claims(claims_of(spark, DELIVERIES))
    statements = monthly.pharmacy_statements(claims, reverts, pharmacies).orderBy("npi", "month").collect()
    assert [tuple(r) for r in statements] == [
        ("1", "2024-01", 8, 2, 170.0, 10.0, 160.0),
        ("1", "2024-02", 0, 4, 0.0, 120.0, 40.0),
        ("2", "2024-01", 2, 0, 16.0, 0.0, 16.0),
    ]
    totals = analytics.pharmacy_totals(reconcile.flagged_claims(claims, pharmacies, reverts)).collect()
    assert {r.npi: r.revenue for r in totals} == {r.npi: r.balance for r in statements}


def test_quiet_months_repeat_the_figures_before_them(spark, dimensions):
    pharmacies, _ = dimensions
    claims = cleaning.valid_claims_with(claims_of(spark, [*DELIVERIES[:1], ("c9", "d", "2", "1", "3", "2024-01-09", 70)]), "file_time")
    reverts = spark.createDataFrame([("c1", dt.datetime(2024, 4, 1))], "claim_id string, file_time timestamp_ntz")
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    found = monthly.fill_month_development(claims, reverts, pharmacies, months).orderBy("known_month").collect()
    figures = [(2, 0, 40.0), (2, 0, 40.0), (3, 0, 43.0), (3, 2, 3.0)]
    assert [tuple(r) for r in found] == [("2024-01", m, *f) for m, f in zip(months, figures)]
    assert monthly.fill_month_development(claims.where("false"), reverts, pharmacies, []).collect() == []


def test_compressed_reports_read_back_the_same(spark, tmp_path):
    pharmacies = spark.createDataFrame([("1", "a"), ("2", None)], "id string, chain string")
    reverts = spark.createDataFrame([], schemas.RAW_REVERTS)
    for name, compression in (("plain", "none"), ("small", "gzip")):
        report_job.run_on_tables(claims_of(spark, DELIVERIES), reverts, pharmacies, str(tmp_path / name), compression=compression)
        parts = [p.name for p in (tmp_path / name).glob("*/version-*/part-*")]
        assert parts and all(p.endswith(".json.gz") == (compression == "gzip") for p in parts)
    assert diff_reports(spark, str(tmp_path / "plain"), str(tmp_path / "small")).collect() == []


def test_swapping_the_folders_swaps_added_and_removed(spark, tmp_path, dimensions):
    pharmacies = spark.createDataFrame([("1", "a"), ("2", None)], "id string, chain string")
    reverts = spark.createDataFrame([], schemas.RAW_REVERTS)
    for name, rows in (("old", DELIVERIES[:4]), ("new", [DELIVERIES[0], *DELIVERIES[4:]])):
        report_job.run_on_tables(claims_of(spark, rows), reverts, pharmacies, str(tmp_path / name))
    there, back = (diff_reports(spark, *(str(tmp_path / n) for n in names)).collect() for names in itertools.permutations(("old", "new")))
    metrics = {(r.npi, r.ndc): (r.change, r.fields) for r in there if r.report == "metrics_by_npi_ndc"}
    assert metrics == {
        ("1", "d1"): ("changed", ["fills", "avg_price", "total_price"]),
        ("1", "d2"): ("removed", []),
        ("2", "d1"): ("added", []),
        ("2", "d3"): ("added", []),
    }
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert_same_rows([(r.report, r.npi, r.ndc, swap[r.change], r.fields) for r in there], back)
    assert diff_reports(spark, str(tmp_path / "old"), str(tmp_path / "old")).collect() == []

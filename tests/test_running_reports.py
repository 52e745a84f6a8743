"""Streams that keep tables current: days emitted as they close, buckets rewritten only when touched. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rxrecon import schemas
from rxrecon.operators import cleaning, reconcile, reports
from rxrecon.streaming import jobs, sources


def land(spark, path, rows):
    """Add a file of claims (id, ndc, price, timestamp, day of January on which it landed) to a landing folder."""
    data = [(i, ndc, "1", "1", price, ts, None, f"claims/{day}.json", dt.datetime(2024, 1, day, 5)) for i, ndc, price, ts, day in rows]
    spark.createDataFrame(data, schemas.RAW_CLAIMS).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def pharmacies(spark):
    return spark.createDataFrame([("1", "a")], schemas.PHARMACIES)


def test_each_day_is_emitted_once_it_closes(spark, tmp_path, pharmacies):
    landing, out = str(tmp_path / "claims"), str(tmp_path / "fills")

    def run(rows):
        land(spark, landing, rows)
        jobs.await_all([jobs.daily_fills_on_time_stream(sources.claim_stream(spark, landing), pharmacies, out, str(tmp_path / "ckpt"))])
        return sorted((r.day.day, r.ndc, r.fills, r.revenue) for r in jobs.daily_fills(spark, out).collect())

    assert run([("c1", "d", "1", "2024-01-01", 2), ("c2", "d", "2", "2024-01-02", 2)]) == []
    first = (1, "d", 2, 4.0)
    assert run([("c3", "d", "3", "2024-01-01", 4), ("c4", "e", "4", "2024-01-04", 5)]) == [first]
    assert run([("c5", "d", "9", "2024-01-01", 5)]) == [first]  # too late
    assert run([("c6", "e", "1", "2024-01-01", 3)]) == [first, (1, "e", 1, 1.0)]  # on time, but read later
    jobs.close_open_days(spark, out)
    rest = [(2, "d", 1, 2.0), (4, "e", 1, 4.0)]
    assert sorted((r.day.day, r.ndc, r.fills, r.revenue) for r in jobs.daily_fills(spark, out).collect()) == [first, (1, "e", 1, 1.0), *rest]
    assert run([("c7", "e", "1", "2024-01-04", 7)])[-1] == (4, "e", 1, 4.0)  # the stream went on; day 4 is open again
    assert run([("c8", "e", "1", "2024-01-30", 31)])[-1] == (4, "e", 2, 5.0)


def test_a_batch_rewrites_only_the_buckets_of_its_drugs(spark, tmp_path, pharmacies):
    landing, reverted, state = (str(tmp_path / n) for n in ("claims", "reverts", "state"))

    def run():
        jobs.await_all([
            jobs.cheapest_chains_stream(
                sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted), pharmacies, state, str(tmp_path / "ckpt")
            )
        ])
        versions = [d for d in os.listdir(f"{state}/cheapest_chains") if d.startswith("v=")]
        newest = max(versions, key=lambda d: int(d[2:]))
        return len([d for d in os.listdir(f"{state}/cheapest_chains/{newest}") if d.startswith("bucket=")])

    def revert(name, claim):
        rows = [(name, claim, "2024-01-02", "reverts/r.json", dt.datetime(2024, 1, 2))]
        spark.createDataFrame(rows, schemas.RAW_REVERTS).coalesce(1).write.mode("append").parquet(reverted)

    revert("r0", "late")
    land(spark, landing, [(f"c{i}", f"d{i}", "5", "2024-01-01", 1) for i in range(30)])
    assert run() > 10
    land(spark, landing, [("x", "d3", "7", "2024-01-01", 2), ("late", "d3", "100", "2024-01-01", 2)])
    assert run() == 1
    report = {r.ndc: r.chain[0].avg_price for r in jobs.latest_report(spark, state, "cheapest_chains").collect()}
    assert report == {f"d{i}": 6.0 if i == 3 else 5.0 for i in range(30)}
    revert("r1", "c7")  # the only claim of its drug
    run()
    assert {r.ndc for r in jobs.latest_report(spark, state, "cheapest_chains").collect()} == {f"d{i}" for i in range(30) if i != 7}


def test_valid_and_rejected_claims_are_kept_apart_across_restarts(spark, tmp_path):
    landing, table, quarantine = (str(tmp_path / n) for n in ("claims", "table", "quarantine"))
    for rows in ([("c1", "d", "5", "2024-01-01", 1), ("c2", "d", "x", "2024-01-01", 1)], [("c3", "d", "5", "never", 2), ("c1", "d", "5", "2024-01-01", 2)]):
        land(spark, landing, rows)
        jobs.await_all(jobs.clean_claims_stream(sources.claim_stream(spark, landing), table, quarantine, str(tmp_path / "ckpt")))
    assert sorted((r.claim_id, r.file_name) for r in spark.read.parquet(table).collect()) == [("c1", "claims/1.json"), ("c1", "claims/2.json")]
    assert sorted((r.id, r.reason) for r in spark.read.parquet(quarantine).collect()) == [("c2", "bad_number"), ("c3", "bad_timestamp")]


def test_running_metrics_follow_reverts_in_any_order(spark, tmp_path, pharmacies):
    landing, reverted, state = (str(tmp_path / n) for n in ("claims", "reverts", "state"))
    claims = [(f"c{i}", f"d{i % 3}", str(i), "2024-01-01", 1 + i % 2) for i in range(12)]
    cancels = [(f"r{i}", f"c{i}", "2024-01-02", "reverts/r.json", dt.datetime(2024, 1, 2)) for i in (0, 1, 5, 6, 99)]
    for part in (0, 1):
        land(spark, landing, claims[part::2])
        spark.createDataFrame(cancels[1 - part :: 2], schemas.RAW_REVERTS).coalesce(1).write.mode("append").parquet(reverted)
        jobs.await_all([
            jobs.pharmacy_drug_metrics_stream(
                sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted), pharmacies, state, str(tmp_path / "ckpt")
            )
        ])
    raw = spark.read.parquet(landing), spark.read.parquet(reverted)
    flagged = reconcile.flagged_claims(cleaning.clean_claims(raw[0]), pharmacies, cleaning.clean_reverts(raw[1]))
    want = sorted(tuple(r) for r in reports.pharmacy_drug_metrics(flagged).collect())
    assert sorted(tuple(r) for r in jobs.latest_report(spark, state, "metrics").collect()) == want


def test_a_batch_writes_only_the_groups_it_changed(spark, tmp_path, pharmacies):
    landing, reverted, state = (str(tmp_path / n) for n in ("claims", "reverts", "state"))
    spark.createDataFrame([], schemas.RAW_REVERTS).write.parquet(reverted)
    for rows in ([(f"c{i}", f"d{i}", "5", "2024-01-01", 1) for i in range(200)], [("x", "d3", "7", "2024-01-01", 2)]):
        land(spark, landing, rows)
        jobs.await_all([
            jobs.pharmacy_drug_metrics_stream(
                sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted), pharmacies, state, str(tmp_path / "ckpt"), buckets=1
            )
        ])
    newest = max((d for d in os.listdir(f"{state}/metrics") if d.startswith("v=")), key=lambda d: int(d[2:]))
    assert spark.read.parquet(f"{state}/metrics/{newest}").count() < 50  # one, and a few that the filter lets pass
    report = {r.ndc: (r.fills, r.total_price) for r in jobs.latest_report(spark, state, "metrics").collect()}
    assert report == {f"d{i}": (2, 12.0) if i == 3 else (1, 5.0) for i in range(200)}


def test_a_drug_leaves_the_cheapest_chains_and_returns(spark, tmp_path, pharmacies):
    landing, reverted, state = (str(tmp_path / n) for n in ("claims", "reverts", "state"))
    cancel = [("r1", "c1", "2024-01-02", "reverts/r.json", dt.datetime(2024, 1, 2))]
    seen = []
    for claims, reverts in (([("c1", "d", "5", "2024-01-01", 1), ("c2", "e", "6", "2024-01-01", 1)], []), ([], cancel), ([("c3", "d", "8", "2024-01-01", 3)], [])):
        land(spark, landing, claims)
        spark.createDataFrame(reverts, schemas.RAW_REVERTS).coalesce(1).write.mode("append").parquet(reverted)
        jobs.await_all([
            jobs.cheapest_chains_stream(
                sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted), pharmacies, state, str(tmp_path / "ckpt"), buckets=1
            )
        ])
        seen.append({r.ndc: r.chain[0].avg_price for r in jobs.latest_report(spark, state, "cheapest_chains").collect()})
    assert seen == [{"d": 5.0, "e": 6.0}, {"e": 6.0}, {"d": 8.0, "e": 6.0}]


def test_cheapest_chains_follow_reverts_in_any_order(spark, tmp_path):
    landing, reverted, state = (str(tmp_path / n) for n in ("claims", "reverts", "state"))
    pharmacies = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", None)], schemas.PHARMACIES)
    claims = [(f"c{i % 150}", f"d{i % 100}", str(1 + i % 7), "2024-01-01", 1 + i % 2) for i in range(300)]
    cancels = [(f"r{i}", f"c{i}", "2024-01-02", "reverts/r.json", dt.datetime(2024, 1, 2)) for i in (0, 1, 5, 6, 999)]
    for part in (claims[::2], claims[1::2], []):
        land(spark, landing, part)
        spark.createDataFrame(cancels[:2] if part else cancels[2:], schemas.RAW_REVERTS).coalesce(1).write.mode("append").parquet(reverted)
        jobs.await_all([
            jobs.cheapest_chains_stream(
                sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted), pharmacies, state, str(tmp_path / "ckpt"), buckets=1
            )
        ])
    raw = spark.read.parquet(landing), spark.read.parquet(reverted)
    flagged = reconcile.flagged_claims(cleaning.clean_claims(raw[0]), pharmacies, cleaning.clean_reverts(raw[1]))
    want = sorted(tuple(r) for r in reports.cheapest_chains(reconcile.active_claims(flagged)).collect())
    assert sorted(tuple(r) for r in jobs.latest_report(spark, state, "cheapest_chains").collect()) == want
    sums = spark.read.parquet(f"{state}/sums")
    assert sums.where("batch_id = 2").count() < 60  # those with a cancelled claim, and a few that the filter lets pass


def test_a_claim_that_comes_again_matches_no_revert_twice(spark, tmp_path, pharmacies):
    landing, reverted, out, checkpoint = (str(tmp_path / n) for n in ("claims", "reverts", "out", "ckpt"))
    cancels = [(f"r{i}", f"c{i}", "2024-01-02", "reverts/r.json", dt.datetime(2024, 1, 2)) for i in (1, 2, 1)]
    for i, claims in enumerate(([("c1", "d", "5", "2024-01-01", 1)], [("c1", "d", "5", "2024-01-01", 2)] * 2, [("c2", "d", "5", "2024-01-01", 3)] * 2)):
        land(spark, landing, claims)
        spark.createDataFrame(cancels[i : i + 1], schemas.RAW_REVERTS).coalesce(1).write.mode("append").parquet(reverted)
        jobs.await_all([
            jobs.revert_matching_stream(sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted), pharmacies, out, checkpoint)
        ])
    assert sorted(r.id for r in jobs.revert_matches(spark, out).collect()) == ["r1", "r1", "r2"]
    assert not [name for name, _, _ in os.walk(checkpoint) if name.endswith("/state")]  # no claim waits in the stream's state


def rows_read(spark, tmp_path, start):
    """The rows that a job on both streams reads for two claims and one revert."""
    landing, reverted = str(tmp_path / "claims"), str(tmp_path / "reverts")
    land(spark, landing, [("c1", "d", "5", "2024-01-01", 1), ("c2", "d", "6", "2024-01-01", 1)])
    cancel = [("r1", "c1", "2024-01-02", "reverts/r.json", dt.datetime(2024, 1, 2))]
    spark.createDataFrame(cancel, schemas.RAW_REVERTS).coalesce(1).write.parquet(reverted)
    query = start(sources.claim_stream(spark, landing), sources.revert_stream(spark, reverted))
    jobs.await_all([query])
    return sum(p.numInputRows for p in query.recentProgress)


def test_cheapest_chains_read_each_delivery_once(spark, tmp_path, pharmacies):
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "ckpt")
    assert rows_read(spark, tmp_path, lambda *streams: jobs.cheapest_chains_stream(*streams, pharmacies, state, checkpoint)) == 3


def test_revert_matching_reads_each_delivery_once(spark, tmp_path, pharmacies):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert rows_read(spark, tmp_path, lambda *streams: jobs.revert_matching_stream(*streams, pharmacies, out, checkpoint)) == 3
    assert [r.id for r in jobs.revert_matches(spark, out).collect()] == ["r1"]


def test_daily_fills_are_read_without_moving_or_sorting_them(spark, tmp_path, pharmacies):
    landing, out = str(tmp_path / "claims"), str(tmp_path / "fills")
    land(spark, landing, [("c1", "d", "1", "2024-01-01", 2), ("c2", "d", "2", "2024-01-09", 9)])
    jobs.await_all([jobs.daily_fills_on_time_stream(sources.claim_stream(spark, landing), pharmacies, out, str(tmp_path / "ckpt"))])
    fills = jobs.daily_fills(spark, out)
    assert [(r.day.day, r.fills) for r in fills.collect()] == [(1, 1)]
    plan = fills._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan.split("BroadcastHashJoin")[0] and "SortMergeJoin" not in plan and "SortAggregate" not in plan

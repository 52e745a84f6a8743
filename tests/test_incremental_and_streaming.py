"""Incremental tables and streams on small hand-built deliveries: reruns, restarts, late reverts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxrecon import schemas
from rxrecon.plans import incremental
from rxrecon.streaming import jobs, sources


def _claims(spark, rows):
    data = [
        (cid, "00000000001", npi, q, p, ts, None, f"claims/{name}.json", dt.datetime(2024, 1, day, 22, 30))
        for cid, npi, q, p, ts, name, day in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_CLAIMS)


def _reverts(spark, rows):
    data = [(rid, cid, ts, f"reverts/{name}.json", dt.datetime(2024, 1, day, 22, 30)) for rid, cid, ts, name, day in rows]
    return spark.createDataFrame(data, schemas.RAW_REVERTS)


CLAIM_ROWS = [
    ("c1", "1", "10", "20", "2024-01-01T10:00:00", "d1", 1),
    ("c2", "1", "0", "20", "2024-01-01T10:00:00", "d1", 1),
    ("c3", "2", "5", "5", "2024-01-02", "d2", 2),
    ("c4", "9", "1", "1", "2024-01-03", "d3", 3),
    ("c1", "1", "10", "25", "2024-01-01T10:00:00", "d3", 3),
]


def test_claim_loader_never_loads_a_file_twice(spark, tmp_path):
    raw = _claims(spark, CLAIM_ROWS)
    loader = incremental.ClaimFileLoader(spark, str(tmp_path / "table"))
    first = raw.filter(F.col("file_time") < F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))
    assert loader.load(first) is not None
    assert loader.load(first) is None
    everything = raw
    loader.load(everything, commit=False)
    loader.load(everything)
    table = sorted((r.claim_id, r.file_name) for r in loader.table().collect())
    assert table == [("c1", "claims/d1.json"), ("c1", "claims/d3.json"), ("c3", "claims/d2.json"), ("c4", "claims/d3.json")]
    assert [r.reason for r in loader.quarantine().collect()] == ["out_of_range"]


def test_revert_status_applies_reverts_that_come_first(spark, tmp_path):
    status = incremental.RevertStatusTable(spark, str(tmp_path / "status"))
    no_claims = spark.createDataFrame([], "claim_id string")
    early = spark.createDataFrame([("c1", "2024-01-05T00:00:00+01:00"), ("c1", "2024-01-04T23:30:00")], "claim_id string, timestamp string")
    status.merge(no_claims, early)
    assert status.table().count() == 0
    claims = spark.createDataFrame([("c1",), ("c2",)], "claim_id string")
    no_reverts = spark.createDataFrame([], "claim_id string, timestamp string")
    status.merge(claims, no_reverts, commit=False)
    status.merge(claims, no_reverts)
    rows = {r.claim_id: (r.reverted, r.first_revert) for r in status.table().collect()}
    assert rows["c2"] == (False, None)
    assert rows["c1"][0] is True
    assert rows["c1"][1].replace(tzinfo=None) == dt.datetime(2024, 1, 4, 23, 0)


def test_pharmacy_dimension_rerun_adds_nothing(spark, tmp_path):
    dim = incremental.PharmacyDimension(spark, str(tmp_path / "dim"))
    batch = spark.createDataFrame([("1", "a"), ("1", None), ("1", None), ("2", "b"), (" ", "c")], "id string, chain string")
    dim.merge(batch)
    dim.merge(batch)
    more = spark.createDataFrame([("1", None), ("3", "c")], "id string, chain string")
    dim.merge(more)
    assert sorted(tuple(r) for r in dim.table().fillna("<null>").collect()) == [
        ("1", "<null>"),
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
    ]


def test_streamed_revert_matching_is_order_free_and_restartable(spark, tmp_path):
    claims_dir, reverts_dir = str(tmp_path / "claims"), str(tmp_path / "reverts")
    pharmacies = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", None)], "npi string, chain string")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The revert of c3 lands before its claim; c1's claim lands twice.
    _reverts(spark, [("r3", "c3", "2024-01-02", "e1", 1)]).write.mode("append").parquet(reverts_dir)
    _claims(spark, CLAIM_ROWS[:2]).write.mode("append").parquet(claims_dir)
    jobs.await_all([jobs.revert_matching_stream(sources.claim_stream(spark, claims_dir), sources.revert_stream(spark, reverts_dir), pharmacies, out, ckpt)])
    _claims(spark, CLAIM_ROWS[2:]).write.mode("append").parquet(claims_dir)
    _reverts(spark, [("r1", "c1", "2024-01-03", "e2", 3), ("r9", "nobody", "2024-01-03", "e2", 3)]).write.mode("append").parquet(reverts_dir)
    jobs.await_all([jobs.revert_matching_stream(sources.claim_stream(spark, claims_dir), sources.revert_stream(spark, reverts_dir), pharmacies, out, ckpt)])
    got = sorted((r.id, r.claim_id, r.npi, r.chain or "") for r in spark.read.parquet(out).collect())
    assert got == [("r1", "c1", "1", "a"), ("r1", "c1", "1", "b"), ("r3", "c3", "2", "")]


def test_streamed_metrics_equal_batch_metrics(spark, tmp_path):
    from rxrecon.operators import cleaning, reconcile, reports

    claims_dir, reverts_dir = str(tmp_path / "claims"), str(tmp_path / "reverts")
    pharmacies = spark.createDataFrame([("1", "a"), ("2", None)], "npi string, chain string")
    raw_claims = _claims(spark, CLAIM_ROWS)
    raw_reverts = _reverts(spark, [("r3", "c3", "2024-01-02", "e1", 1), ("r1", "c1", "2024-01-03", "e2", 3)])
    raw_reverts.limit(1).write.mode("append").parquet(reverts_dir)
    raw_claims.filter("file_name = 'claims/d1.json'").write.mode("append").parquet(claims_dir)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def start():
        return jobs.pharmacy_drug_metrics_stream(
            sources.claim_stream(spark, claims_dir), sources.revert_stream(spark, reverts_dir), pharmacies, state, ckpt
        )

    jobs.await_all([start()])
    raw_claims.filter("file_name <> 'claims/d1.json'").write.mode("append").parquet(claims_dir)
    raw_reverts.filter("id = 'r1'").write.mode("append").parquet(reverts_dir)
    jobs.await_all([start()])
    flagged = reconcile.flagged_claims(cleaning.clean_claims(raw_claims), pharmacies, cleaning.clean_reverts(raw_reverts))
    expected = sorted(tuple(r) for r in reports.pharmacy_drug_metrics(flagged).collect())
    got = sorted(tuple(r) for r in jobs.latest_report(spark, state, "metrics").collect())
    assert got == expected


def test_revert_status_compaction_keeps_the_same_table(spark, tmp_path):
    batches = [
        ([("c1",), ("c2",)], [("c3", "2024-01-02T00:00:00")]),
        ([("c3",)], [("c1", "2024-01-05T00:00:00"), ("c1", "2024-01-04T12:00:00+02:00")]),
        ([("c4",), ("c1",)], []),
        ([], [("c2", "2024-01-07T00:00:00"), ("c4", "2024-01-01T00:00:00")]),
        ([("c5",)], [("c9", "2024-01-01T00:00:00")]),
    ]
    tables = []
    for every in (2, 100):
        status = incremental.RevertStatusTable(spark, str(tmp_path / f"status-{every}"), compact_every=every)
        for claims, reverts in batches:
            status.merge(
                spark.createDataFrame(claims, "claim_id string"),
                spark.createDataFrame(reverts, "claim_id string, timestamp string"),
            )
        tables.append(sorted(tuple(r) for r in status.table().collect()))
    assert tables[0] == tables[1]
    got = {r[0]: (r[1], r[2]) for r in tables[0]}
    assert set(got) == {"c1", "c2", "c3", "c4", "c5"}
    assert got["c1"][1].replace(tzinfo=None) == dt.datetime(2024, 1, 4, 10, 0)
    assert got["c5"] == (False, None) and got["c4"][0] and got["c3"][0]

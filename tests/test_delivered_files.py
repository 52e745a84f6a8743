"""Deliveries with unusual names, headers and texts, and reports whose rewrite fails. All rows are made up."""

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rxrecon.functions import timestamp_instant
from rxrecon.functions.rounding import round_half_even_2
from rxrecon.operators.analytics import metrics_rollup
from rxrecon.operators.reports import pharmacy_drug_metrics, pharmacy_drug_metrics_of
from rxrecon.plans.incremental import ClaimFileLoader
from rxrecon.sources import sinks
from rxrecon.sources.csv_files import scan_pharmacy_files
from rxrecon.sources.json_files import load_damaged_lines, scan_damaged_lines, scan_event_files
from rxrecon.streaming import jobs, sources


def test_csv_files_with_empty_first_line_mark_and_spaces(spark, tmp_path):
    folder = tmp_path / "pharmacies"
    folder.mkdir()
    (folder / "late line.csv").write_text("\nid,chain\n1,a\n", encoding="utf-8")
    (folder / "mark+1.csv").write_text("\ufeffid,chain\r\n2,b\r\n", encoding="utf-8")
    (folder / "blank.csv").write_text(" \n", encoding="utf-8")
    rows = {tuple(r) for r in scan_pharmacy_files(spark, str(tmp_path)).collect()}
    assert rows == {("pharmacies/late line.csv", "1", "a"), ("pharmacies/mark+1.csv", "2", "b")}


@pytest.mark.parametrize("text", ["  \nid,chain\n1,a\n", " id,chain\n1,a\n"])
def test_a_header_is_taken_as_it_is(spark, tmp_path, text):
    (tmp_path / "pharmacies").mkdir()
    (tmp_path / "pharmacies" / "spaced.csv").write_text(text, encoding="utf-8")
    with pytest.raises(ValueError, match="spaced.csv"):
        scan_pharmacy_files(spark, str(tmp_path))


# Lines made up to be easy to misread: (line, id and q as text), None if it is no JSON object.
LINES = [
    ('{"id":"a","q":3.0e1}', ("a", "3.0e1")),
    (' {"q": NaN, "id":1E5, "note":{"id":"no"}} \r', ("1E5", "NaN")),
    ('{"id":"\\ud800x","q":-Infinity}', ("?x", "-Infinity")),
    ('{"id":"a\u2028b\u0085","q":""}', ("a\u2028b\u0085", "")),
    ('{"ID":"a","q":null}', (None, None)),
    ('{"id":true,"id":"last","q":1.10}', ("last", "1.10")),
    ("{}", (None, None)),
    ('{"id":{"b": [1, 2.50 ,"z"]},"q":[1 , 2]}', ('{"b":[1,2.50,"z"]}', "[1,2]")),
    ('{"id":"[text","q":"INF"}', ("[text", "INF")),
    ('{"id":"x"}{"id":"y"}', None),
    ('{"id":"x"} more', None),
    ('{"id":"x"}] more', None),
    ('{"id":"x"},{"id":"y"}', None),
    ("{'id':'x'}", None),
    ('{"id":+INF}', None),
    ('{"id":007}', None),
    ('{"id": "0', None),
    ("7", None),
    ('[{"id":"x"}]', None),
]


def test_each_line_reads_the_same_alone_and_among_others(spark, tmp_path):
    """Alone, a line decides which decoder reads its file; among others, the array line sends all to the same one."""
    (tmp_path / "claims").mkdir()
    for i, (line, _) in enumerate(LINES):
        (tmp_path / "claims" / f"{i:02}.json").write_bytes(f"\n{line}\n  \n".encode())
    (tmp_path / "claims" / "all.json").write_bytes("\n".join(line for line, _ in LINES).encode())
    scanned = scan_damaged_lines(spark, str(tmp_path), "claims", ["id", "q"])
    records, quarantine = load_damaged_lines(scanned, str(tmp_path / "table"))
    good = [(f"{i:02}", values) for i, (_, values) in enumerate(LINES) if values]
    found = [(r.file_name[7:-5], (r.id, r.q)) for r in records.collect()]
    assert len(found) == 2 * len(good) and set(found) == {*good, *(("all", v) for _, v in good)}
    bad = [(f"{i:02}", line) for i, (line, values) in enumerate(LINES) if not values]
    assert {(r.file_name[7:-5], r.line) for r in quarantine.collect()} == {*bad, *(("all", line) for _, line in bad)}


@pytest.mark.parametrize("i", [i for i, (_, values) in enumerate(LINES) if not values and i < len(LINES) - 2])
def test_text_that_is_no_json_fails_the_scan_by_name(spark, tmp_path, i):
    (tmp_path / "claims").mkdir()
    (tmp_path / "claims" / "cut off.json").write_text('{"id":"a"}\n' + LINES[i][0], encoding="utf-8")
    with pytest.raises(Exception, match="cut off.json"):
        scan_event_files(spark, str(tmp_path), "claims", ["id"]).collect()


def test_plain_lines_are_split_across_tasks(spark, tmp_path):
    (tmp_path / "claims").mkdir()
    (tmp_path / "claims" / "large.json").write_text("".join(f'{{"id":{i}.0}}\n' for i in range(60_000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        scanned = scan_event_files(spark, str(tmp_path), "claims", ["id"])
        assert scanned.rdd.getNumPartitions() > 3
        assert {r.id for r in scanned.collect()} == {f"{i}.0" for i in range(60_000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_json_text_with_line_separators_and_file_names_with_spaces(spark, tmp_path):
    folder = tmp_path / "claims"
    folder.mkdir()
    text = "a\u2028b\u0085c"
    (folder / "day 1.json").write_text(json.dumps({"id": text}, ensure_ascii=False) + "\n", encoding="utf-8")
    assert [tuple(r) for r in scan_event_files(spark, str(tmp_path), "claims", ["id"]).collect()] == [("claims/day 1.json", True, text)]


def test_a_failed_rewrite_leaves_the_old_report(spark, tmp_path):
    path = str(tmp_path / "report")
    sinks.write_json_report(spark.range(3), path, ["id"])
    broken = spark.range(5).selectExpr("if(id < 4, id, raise_error('stop')) as id")
    with pytest.raises(Exception, match="stop"):
        sinks.write_json_report(broken, path)
    assert sorted(r.id for r in sinks.read_json_report(spark, path, spark.range(1).schema).collect()) == [0, 1, 2]
    sinks.write_json_report(spark.range(1), path)
    assert sinks.read_json_report(spark, path, spark.range(1).schema).count() == 1


def test_csv_snapshot_keeps_spaces_and_quotes(spark, tmp_path):
    rows = [(" 0123", 'Oak "Inn" ')]
    sinks.write_csv_snapshot(spark.createDataFrame(rows, "npi string, chain string"), str(tmp_path / "csv"))
    found = [row for part in (tmp_path / "csv").glob("*.csv") for row in csv.reader(part.open(newline=""))]
    assert [row for row in found if row != ["npi", "chain"]] == [list(rows[0])]


def test_infinite_prices_and_wide_offsets(spark):
    values = spark.createDataFrame([(2.675,), (float("inf"),), (None,)], "v double").select(round_half_even_2(F.col("v")))
    assert [r[0] for r in values.collect()] == [2.67, float("inf"), None]
    texts = spark.createDataFrame([("2024-01-02T01:00:00+20:00",), ("2024-01-01T10:00:00.500000-23:30",), ("2024-01-01T10:00:00",), ("x",)], "t string")
    got = [r[0] for r in texts.select(timestamp_instant(texts.t).cast("string")).collect()]
    assert got == ["2024-01-01 05:00:00", "2024-01-02 09:30:00.5", "2024-01-01 10:00:00", None]


FLAGGED = "npi string, ndc string, chain string, unit_price double, price double, is_reverted boolean"


def test_rollup_of_nothing_has_a_total(spark):
    rows = metrics_rollup(spark.createDataFrame([], FLAGGED)).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, None, 0, 0, 0.0)]


def test_metrics_before_and_after_attaching_chains_agree(spark):
    claims = [("1", str(i % 7), 1.0 + i % 3, float(i % 5), i % 4 == 0) for i in range(300)] + [("2", "0", 2.0, 4.0, False), ("9", "0", 1.0, 1.0, False)]
    claims = spark.createDataFrame(claims, "npi string, ndc string, unit_price double, price double, is_reverted boolean")
    pharmacies = spark.createDataFrame([("1", "a"), ("1", None), ("2", "b")], "npi string, chain string")
    want = sorted(tuple(r) for r in pharmacy_drug_metrics(claims.join(pharmacies, "npi")).collect())
    assert sorted(tuple(r) for r in pharmacy_drug_metrics_of(claims, pharmacies).collect()) == want


CLAIM = "id string, ndc string, npi string, quantity string, price string, timestamp string, note string, file_name string, file_time timestamp_ntz"


def _claims(spark, landed):
    rows = [(f"c{i}", "1", "1", "2", "3", "2024-01-01", None, "claims/a.json", landed) for i in range(4)]
    return spark.createDataFrame(rows, CLAIM)


def test_a_file_sent_again_is_loaded_again(spark, tmp_path):
    loader = ClaimFileLoader(spark, str(tmp_path / "table"))
    loader.load(_claims(spark, dt.datetime(2024, 1, 2)))
    loader.load(_claims(spark, dt.datetime(2024, 1, 3)))
    assert loader.load(_claims(spark, dt.datetime(2024, 1, 3))) is None
    assert loader.table().count() == 8


def test_streams_count_a_delivery_in_several_parts(spark, tmp_path):
    landing = str(tmp_path / "claims")
    _claims(spark, dt.datetime(2024, 1, 2, 0, 0, 0, 5)).repartition(4, "id").write.parquet(landing)
    pharmacies = spark.createDataFrame([("1", "a")], "npi string, chain string")
    quality, fills = str(tmp_path / "quality"), str(tmp_path / "fills")
    jobs.await_all([
        jobs.file_quality_stream(sources.claim_stream(spark, landing), quality, str(tmp_path / "c1")),
        jobs.daily_fills_on_time_stream(sources.claim_stream(spark, landing), pharmacies, fills, str(tmp_path / "c2")),
    ])
    assert [(r.rows, r.valid, r.rejected) for r in jobs.file_quality(spark, quality).collect()] == [(4, 4, 0)]
    assert jobs.daily_fills(spark, fills).count() == 0  # the day is still open
    jobs.close_open_days(spark, fills)
    assert [tuple(r) for r in jobs.daily_fills(spark, fills).collect()] == [(dt.date(2024, 1, 1), "1", 4, 12.0)]

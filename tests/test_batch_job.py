"""The batch job from delivery files to reports on a small hand-worked delivery."""

from __future__ import annotations

import json
import os

import pytest

from rxrecon.plans import report_job
from rxrecon.sources import sinks
from rxrecon.sources import csv_files, json_files
from rxrecon import schemas

PHARMACIES_A = "id,chain\n101,alder\n102,birch\n103,cedar\n101,alder\n104,\n"
PHARMACIES_B = "chain,id,city\nalder,105,Leeds\nbirch,105,Leeds\n"
CLAIMS_A = """[
  {"id": "c1", "ndc": "001", "npi": "101", "quantity": 10, "price": 20, "timestamp": "2024-03-01T09:00:00"},
  {"id": "c2", "ndc": "001", "npi": "101", "quantity": 30, "price": 120, "timestamp": "2024-03-01 10:00:00"},
  {"id": "c3", "ndc": "001", "npi": "101", "quantity": 10, "price": 1000, "timestamp": "2024-03-01"},
  {"id": "c4", "ndc": "001", "npi": 102, "quantity": "10", "price": "30", "timestamp": "2024-03-01", "note": "x"},
  {"id": "c5", "ndc": "001", "npi": "103", "quantity": 2.5, "price": 2.5, "timestamp": "2024-03-01T09:00+02:00"},
  {"id": "c6", "ndc": "001", "npi": "104", "quantity": 2.5, "price": 0, "timestamp": "2024-03-01T09:00:00.250"},
  7
]"""
CLAIMS_B = """{"id": "c7", "ndc": "002", "npi": "101", "quantity": 2, "price": 8, "timestamp": "2024-03-02"}
{"id": "c8", "ndc": "003", "npi": "105", "quantity": 1, "price": 2.675, "timestamp": "2024-03-02"}
{"id": "c9", "ndc": "001", "npi": "999", "quantity": 1, "price": 1, "timestamp": "2024-03-02"}

{"id": "x1", "ndc": "001", "npi": "101", "quantity": 0, "price": 1, "timestamp": "2024-03-02"}
{"id": "x2", "ndc": "001", "npi": "101", "quantity": 1, "price": -1, "timestamp": "2024-03-02"}
{"id": "x3", "ndc": "001", "npi": "101", "price": 1, "timestamp": "2024-03-02"}
{"id": "x4", "ndc": "001", "npi": "101", "quantity": 1, "price": 1, "timestamp": "2024-02-30"}
{"id": "x5", "ndc": "001", "npi": "101", "quantity": "1d", "price": 1, "timestamp": "2024-03-02"}
"""
REVERTS_A = """{"id": "r1", "claim_id": "c3", "timestamp": "2024-03-03"}
{"id": "r2", "claim_id": "c3", "timestamp": "2024-03-04"}
{"id": "r3", "claim_id": "c7", "timestamp": "2024-01-01"}
{"id": "r4", "claim_id": "c9", "timestamp": "2024-03-03"}
{"id": "r5", "claim_id": "nobody", "timestamp": "2024-03-03"}
{"id": "r6", "claim_id": "c1", "timestamp": "2024"}
"""

EXPECTED_METRICS = [
    ("101", "001", 3, 1, 3.0, 140.0),
    ("101", "002", 1, 1, None, 0.0),
    ("102", "001", 1, 0, 3.0, 30.0),
    ("103", "001", 1, 0, 1.0, 2.5),
    ("104", "001", 1, 0, 0.0, 0.0),
    ("105", "003", 2, 0, 2.675, 5.35),
]
EXPECTED_CHAINS = [
    ("001", [("cedar", 1.0), ("alder", 3.0)]),
    ("003", [("alder", 2.67), ("birch", 2.67)]),
]
EXPECTED_QUANTITIES = [("001", [2.5, 10.0, 30.0]), ("003", [1.0])]


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


@pytest.fixture()
def delivery(tmp_path):
    root = str(tmp_path / "landing")
    _write(root, "pharmacies/a.csv", PHARMACIES_A)
    _write(root, "pharmacies/b.csv", PHARMACIES_B)
    _write(root, "claims/a.json", CLAIMS_A)
    _write(root, "claims/b.json", CLAIMS_B)
    _write(root, "claims/blank.json", "  \n")
    _write(root, "claims/extra.jsonl", '{"id": "j1", "ndc": "001", "npi": "101", "quantity": 1, "price": 1, "timestamp": "2024-03-02"}\n')
    _write(root, "claims/archive/old.json", '{"id": "o1", "ndc": "001", "npi": "101", "quantity": 1, "price": 1, "timestamp": "2024-03-02"}\n')
    _write(root, "reverts/a.json", REVERTS_A)
    return root


def _metrics_rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run(spark, root, tmp_path, staging=None):
    out = str(tmp_path / "out")
    frames = report_job.run(spark, f"{root}/pharmacies", f"{root}/claims", f"{root}/reverts", out, staging_dir=staging)
    return frames, out


def test_golden_reports(spark, delivery, tmp_path):
    _, out = _run(spark, delivery, tmp_path)
    metrics = report_job.read_report(spark, out, "metrics_by_npi_ndc")
    assert _metrics_rows(metrics) == sorted(EXPECTED_METRICS)
    chains = report_job.read_report(spark, out, "top2_chains_by_ndc").collect()
    assert [(r.ndc, [(e.name, e.avg_price) for e in r.chain]) for r in chains] == EXPECTED_CHAINS
    quantities = report_job.read_report(spark, out, "most_common_quantities_by_ndc").collect()
    assert [(r.ndc, list(r.most_prescribed_quantity)) for r in quantities] == EXPECTED_QUANTITIES


def test_reports_are_sorted_and_write_explicit_nulls(spark, delivery, tmp_path):
    _, out = _run(spark, delivery, tmp_path)
    lines = []
    folder = sinks.current_version(spark, os.path.join(out, "metrics_by_npi_ndc"))
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as handle:
                lines.extend(json.loads(line) for line in handle if line.strip())
    assert [(d["npi"], d["ndc"]) for d in lines] == sorted((d["npi"], d["ndc"]) for d in lines)
    assert all(set(d) == {"npi", "ndc", "fills", "reverted", "avg_price", "total_price"} for d in lines)
    assert any(d["avg_price"] is None for d in lines)


def test_staging_changes_no_report(spark, delivery, tmp_path):
    staging = str(tmp_path / "staging")
    _, out = _run(spark, delivery, tmp_path, staging=staging)
    assert _metrics_rows(report_job.read_report(spark, out, "metrics_by_npi_ndc")) == sorted(EXPECTED_METRICS)
    staged_claims = spark.read.schema(schemas.CLAIMS_WITH_CHAIN).json(f"{staging}/claims")
    assert staged_claims.count() == 9
    staged_reverts = spark.read.json(f"{staging}/reverts")
    assert staged_reverts.count() == 3
    pharmacies = spark.read.option("header", True).csv(f"{staging}/pharmacies")
    assert pharmacies.columns == ["npi", "chain"] and pharmacies.count() == 6


def test_rerun_after_partial_write_gives_clean_reports(spark, delivery, tmp_path):
    out = str(tmp_path / "out")
    claims, reverts, pharmacies = report_job.read_delivered_files(
        spark, f"{delivery}/pharmacies", f"{delivery}/claims", f"{delivery}/reverts"
    )
    first = report_job.build(claims, reverts, pharmacies)
    report_job.write_reports(first, out, names=("metrics_by_npi_ndc",))
    first.flagged.unpersist()
    _run(spark, delivery, tmp_path)
    assert _metrics_rows(report_job.read_report(spark, out, "metrics_by_npi_ndc")) == sorted(EXPECTED_METRICS)


def test_json_scan_keeps_number_text_and_non_objects(spark, tmp_path):
    root = str(tmp_path / "feed")
    _write(root, "claims/a.json", '[{"id": "a", "quantity": 3.0e1, "price": NaN, "ndc": [1, 2], "npi": null}, 7, "s"]')
    _write(root, "claims/b.json", '{"id": "b", "quantity": " 30", "price": true, "timestamp": {"x": 1}}\n\n[1, 2]\n')
    rows = json_files.scan_event_files(spark, root, "claims", schemas.RAW_CLAIM_FIELDS).collect()
    by_id = {r.id: r for r in rows if r.is_object}
    assert by_id["a"].quantity == "3.0e1" and by_id["a"].price == "NaN"
    assert by_id["a"].ndc == "[1,2]" and by_id["a"].npi is None and by_id["a"].timestamp is None
    assert by_id["b"].quantity == " 30" and by_id["b"].price == "true" and by_id["b"].timestamp == '{"x":1}'
    assert sorted(r.file_name for r in rows if not r.is_object) == ["claims/a.json", "claims/a.json", "claims/b.json"]


def test_json_scan_fails_on_broken_text_naming_the_file(spark, tmp_path):
    root = str(tmp_path / "feed")
    _write(root, "claims/cut.json", '{"id": "a", "quantity": 1}\n{"id": "b", "quan')
    with pytest.raises(Exception, match="cut.json"):
        json_files.scan_event_files(spark, root, "claims", schemas.RAW_CLAIM_FIELDS).collect()


def test_csv_scan_aligns_columns_by_name(spark, tmp_path):
    root = str(tmp_path / "feed")
    _write(root, "pharmacies/a.csv", 'ID,Chain,State\n007,"Oak, Elm",CA\n008,,NY\n')
    _write(root, "pharmacies/b.csv", 'chain,npi,city\n"He said ""hi""", 009 ,X\n')
    _write(root, "pharmacies/empty.csv", "")
    rows = sorted(tuple(r) for r in csv_files.scan_pharmacy_files(spark, root).collect())
    assert rows == [
        ("pharmacies/a.csv", "007", "Oak, Elm"),
        ("pharmacies/a.csv", "008", None),
        ("pharmacies/b.csv", " 009 ", 'He said "hi"'),
    ]


def test_csv_scan_rejects_file_without_chain(spark, tmp_path):
    root = str(tmp_path / "feed")
    _write(root, "pharmacies/bad.csv", "id,name\n1,x\n")
    with pytest.raises(ValueError, match="bad.csv"):
        csv_files.scan_pharmacy_files(spark, root)


def test_empty_claims_give_empty_reports_with_schemas(spark, tmp_path):
    claims = spark.createDataFrame([], schemas.RAW_CLAIMS)
    reverts = spark.createDataFrame([("r1", "c1", "2024-01-01", "f", None)], schemas.RAW_REVERTS)
    pharmacies = spark.createDataFrame([("1", "a")], schemas.RAW_PHARMACIES)
    out = str(tmp_path / "out")
    report_job.run_on_tables(claims, reverts, pharmacies, out)
    for name in report_job.REPORT_NAMES:
        df = report_job.read_report(spark, out, name)
        assert df.count() == 0 and df.schema == report_job.REPORT_SCHEMAS[name]


def test_line_layout_reads_json_lines_splittably(spark, delivery):
    auto = json_files.scan_event_files(spark, delivery, "reverts", schemas.RAW_REVERT_FIELDS).collect()
    lines = json_files.scan_event_files(spark, delivery, "reverts", schemas.RAW_REVERT_FIELDS, layout="lines").collect()
    assert sorted(map(tuple, auto)) == sorted(map(tuple, lines))


def test_line_layout_keeps_an_array_line_as_one_record(spark, tmp_path):
    root = str(tmp_path / "feed")
    _write(root, "claims/a.json", '[{"id": "a"}, {"id": "b"}]\n{"id": "c"}\n')
    rows = json_files.scan_event_files(spark, root, "claims", schemas.RAW_CLAIM_FIELDS, layout="lines").collect()
    assert sorted((r.is_object, r.id) for r in rows) == [(False, None), (True, "c")]


def test_array_layout_rejects_json_lines(spark, delivery):
    with pytest.raises(Exception, match="not a JSON array"):
        json_files.scan_event_files(spark, delivery, "reverts", schemas.RAW_REVERT_FIELDS, layout="array").collect()


def test_lenient_scan_drops_text_that_is_not_json(spark, tmp_path):
    root = str(tmp_path / "feed")
    # Deliberately cut-off line, made up for the test.
    _write(root, "claims/cut.json", '{"id": "a", "quantity": 1}\n{"id": "b", "quan\n')
    rows = json_files.scan_event_files(spark, root, "claims", schemas.RAW_CLAIM_FIELDS, strict=False).collect()
    assert [r.id for r in rows] == ["a"]


def test_missing_folder_fails_and_empty_folder_gives_no_rows(spark, tmp_path):
    root = str(tmp_path / "feed")
    os.makedirs(os.path.join(root, "claims"))
    os.makedirs(os.path.join(root, "pharmacies"))
    assert json_files.scan_event_files(spark, root, "claims", schemas.RAW_CLAIM_FIELDS).count() == 0
    assert csv_files.scan_pharmacy_files(spark, root).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        json_files.scan_event_files(spark, root, "reverts", schemas.RAW_REVERT_FIELDS).count()


@pytest.mark.parametrize("shard_rows", [1000, 2])
def test_array_layout_round_trip(spark, tmp_path, shard_rows):
    from rxrecon.sources import sinks

    rows = [("b", "1", 2, 0, None, 0.0), ("a", "2", 1, 1, 1.5, 3.0), ("a", "1", 3, 0, 0.1 + 0.2, 7.25)]
    df = spark.createDataFrame(rows, schemas.METRICS)
    path = str(tmp_path / f"metrics-{shard_rows}")
    sinks.write_json_report(df, path, ["npi", "ndc"], layout="array", shard_rows=shard_rows)
    back = sinks.read_json_report(spark, path, schemas.METRICS, layout="array")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    shards = spark.read.text(sinks.current_version(spark, path)).orderBy("_shard").collect()
    assert [(d["npi"], d["ndc"]) for s in shards for d in json.loads(s.value)] == [("a", "1"), ("a", "2"), ("b", "1")]
    if shard_rows == 1000:
        texts = [r.value for r in spark.read.text(sinks.current_version(spark, path)).collect()]
        assert len(texts) == 1
        assert [(d["npi"], d["ndc"]) for d in json.loads(texts[0])] == [("a", "1"), ("a", "2"), ("b", "1")]
        assert json.loads(texts[0])[2]["avg_price"] is None


def test_command_line_runs_the_job(spark, delivery, tmp_path, capsys):
    from rxrecon import cli

    out = str(tmp_path / "cli-out")
    cli.main(
        [
            "--pharmacies-dir", f"{delivery}/pharmacies",
            "--claims-dir", f"{delivery}/claims",
            "--reverts-dir", f"{delivery}/reverts",
            "--outdir", out,
            "--report-layout", "array",
        ]
    )
    printed = capsys.readouterr().out.split()
    assert printed == [f"{out}/{name}" for name in report_job.REPORT_NAMES]
    metrics = report_job.read_report(spark, out, "metrics_by_npi_ndc", report_layout="array")
    assert _metrics_rows(metrics) == sorted(EXPECTED_METRICS)

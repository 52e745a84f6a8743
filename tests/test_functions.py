"""Column functions on hand-made odd values, and the shape of the main plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxrecon import queries
from rxrecon.functions import canonical_timestamp, is_valid_timestamp, parse_number, round_half_even_2, timestamp_instant

NUMBERS = [
    ("30", 30.0),
    (" 30", 30.0),
    ("30.0 ", 30.0),
    ("3.0e1", 30.0),
    ("-12.50", -12.5),
    (".5", 0.5),
    ("5.", 5.0),
    ("+7", 7.0),
    ("1e3", 1000.0),
    ("1e999", None),
    ("NaN", None),
    ("Infinity", None),
    ("1d", None),
    ("thirty", None),
    ("1_000", None),
    ("true", None),
    ("$12.00", None),
    ("N/A", None),
    ("", None),
    ("0x1p3", None),
    (None, None),
]


def test_parse_number(spark):
    df = spark.createDataFrame(NUMBERS, "text string, expected double")
    for row in df.select("text", "expected", parse_number(F.col("text")).alias("got")).collect():
        assert row.got == row.expected, row.text


TIMESTAMPS = [
    ("2024-03-01", "2024-03-01T00:00:00"),
    ("2024-03-01 09:00:00.250Z", "2024-03-01T09:00:00.250000+00:00"),
    ("2024-03-01T09:00-05:00", "2024-03-01T09:00:00-05:00"),
    ("2024-03-01T09:00:00-0500", "2024-03-01T09:00:00-05:00"),
    ("2024-03-01T09:00:00.1234567+0530", "2024-03-01T09:00:00.123456+05:30"),
    ("2024-03-01T09:00:00-00:00", "2024-03-01T09:00:00+00:00"),
    ("2024-03-01T09", "2024-03-01T09:00:00"),
    ("2024-03-01T09:00:00.000", "2024-03-01T09:00:00"),
    ("2024-02-29T23:59:59", "2024-02-29T23:59:59"),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-03-01T25:00", None),
    ("2024-03-01T09:60", None),
    ("2024-03-01T09:00.5", None),
    ("2024-03-01T09:00:00+24:00", None),
    ("2024-03-01Z", None),
    (" 2024-03-01", None),
    ("2024-03-01 ", None),
    ("2024-03-01\n", None),
    ("03/01/2024", None),
    ("2024", None),
    ("0000-01-01", None),
    ("2024-03-01T09:00:00|x", None),
    ("", None),
]


def test_canonical_timestamps(spark):
    df = spark.createDataFrame([(t, e) for t, e in TIMESTAMPS], "text string, expected string")
    rows = df.select("text", "expected", canonical_timestamp(F.col("text")).alias("got"), is_valid_timestamp(F.col("text")).alias("ok")).collect()
    for row in rows:
        assert row.got == row.expected, row.text
        assert row.ok == (row.expected is not None), row.text


def test_instants_apply_offsets_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2024-03-01T09:00:00-05:00",), ("2024-03-01T09:00:00",), ("2024-03-01T09:00:00.250000+00:00",)], "c string"
        )
        micros = [r[0] for r in df.select(F.unix_micros(timestamp_instant(F.col("c")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2024, 3, 1, 9, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [base + 5 * 3_600_000_000, base, base + 250_000]


@pytest.mark.parametrize("value,expected", [(2.675, 2.67), (1.005, 1.0), (0.125, 0.12), (0.375, 0.38), (1.004, 1.0), (2.5, 2.5)])
def test_rounding_uses_the_exact_binary_value(spark, value, expected):
    got = spark.range(1).select(round_half_even_2(F.lit(value))).collect()[0][0]
    assert got == round(value, 2) == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_limit_before_the_shuffle(spark, sf_tiny):
    for job in (queries.pharmacy_drug_metrics, queries.cheapest_chains, queries.common_quantities):
        plan = _plan(job(spark, sf_tiny))
        assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for job in (queries.cheapest_chains_flat, queries.common_quantities_flat, queries.stratified_claim_sample):
        df = job(spark, sf_tiny)
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(queries.pharmacy_drug_metrics(spark, sf_tiny))
    assert "note" not in plan and "file_name" not in plan


def test_delivery_cutoff_reaches_the_scan(spark, sf_tiny):
    df = queries.pharmacy_drug_metrics_as_of(spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(file_time" in plan

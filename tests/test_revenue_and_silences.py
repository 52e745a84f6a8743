"""Revenue drivers, savings and silent days on small made-up claims."""

from __future__ import annotations

import datetime as dt

import pytest

from rxrecon.operators.analytics import chain_revenue_drivers, cheapest_chain_savings, pharmacy_silences

ACTIVE = "npi string, ndc string, chain string, quantity double, price double, unit_price double, timestamp string"


def claim(npi, ndc, chain, quantity, price, day):
    return npi, ndc, chain, float(quantity), float(price), price / quantity, f"{day}T10:00:00"


def test_drivers_add_up_to_the_change(spark):
    rows = [
        claim("1", "kept", "A", 10, 20, "2024-02-01"),
        claim("1", "kept", "A", 30, 90, "2024-08-01"),
        claim("1", "new", "A", 1, 7, "2024-09-01"),
        claim("1", "old", "A", 1, 5, "2024-06-30"),
        claim("1", "old", "A", 1, 999, "2023-12-31"),
        claim("1", "kept", None, 1, 999, "2024-01-01"),
        claim("1", "free", "B", 5, 0, "2024-01-01"),
    ]
    found = chain_revenue_drivers(spark.createDataFrame(rows, ACTIVE), ("2024-01", "2024-06"), ("2024-07", "2024-12"))
    by_chain = {r.chain: tuple(r)[1:] for r in found.collect()}
    assert by_chain == {"A": (25.0, 97.0, 40.0, 30.0, 7.0, 5.0), "B": (0.0,) * 6}
    before, after, volume, price, gained, lost = by_chain["A"]
    assert before + volume + price + gained - lost == pytest.approx(after)


def test_savings_count_claims_without_a_chain(spark):
    rows = [
        claim("1", "x", "B", 1, 2, "2024-01-01"),
        claim("1", "x", "A", 2, 4, "2024-01-01"),
        claim("1", "x", None, 10, 1, "2024-01-01"),
        claim("1", "y", None, 1, 1, "2024-01-01"),
    ]
    found = cheapest_chain_savings(spark.createDataFrame(rows, ACTIVE)).collect()
    assert [tuple(r) for r in found] == [("x", "A", 2.0, 3, 7.0, 26.0)]


def test_longest_silence(spark):
    days = {"1": [1, 4, 7, 10], "2": range(1, 11), "3": [5], "other": [1, 10]}
    rows = [claim(npi, "x", None, 1, 1, f"2024-03-{d:02}") for npi, own in days.items() for d in own]
    claims = spark.createDataFrame(rows + rows[:3], ACTIVE)
    listed = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "A"), ("3", "A"), ("4", None)], "npi string, chain string")
    found = {r.npi: tuple(r)[1:] for r in pharmacy_silences(claims, listed).collect()}
    march = lambda d: dt.date(2024, 3, d)
    assert found == {
        "1": (march(2), march(3), 2), "2": (None, None, 0), "3": (march(6), march(10), 5), "4": (march(1), march(10), 10),
    }
    assert pharmacy_silences(claims.limit(0), listed).count() == 0

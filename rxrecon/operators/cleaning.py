"""Validation of raw claims, reverts and pharmacies.

Each raw row is checked in one projection: no join, no shuffle, so validation runs in the scan
stage. ``annotate_*`` keeps every input column and adds the typed values and the first rule a
row breaks; ``clean_*`` keeps the valid rows and ``rejected_*`` quarantines the rest, so the two
account for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxrecon.functions import finite, number_value, split_canonical, split_is_valid, timestamp_split
from rxrecon.schemas import RAW_CLAIM_FIELDS, RAW_REVERT_FIELDS

# Rejection reasons, in the order the checks apply.
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
OUT_OF_RANGE = "out_of_range"
BAD_TIMESTAMP = "bad_timestamp"


def _parse_once(raw: DataFrame, *parsed: Column) -> DataFrame:
    """``raw`` plus the ``parsed`` columns, each evaluated exactly once per row."""
    return raw.select("*", F.inline(F.array(F.struct(*parsed))))


def _any_null(names: list[str]) -> Column:
    cond = F.lit(False)
    for name in names:
        cond = cond | F.col(name).isNull()
    return cond


def _parsed_claims(raw: DataFrame) -> DataFrame:
    return _parse_once(
        raw,
        number_value(F.col("quantity")).alias("_q_value"),
        number_value(F.col("price")).alias("_p_value"),
        timestamp_split(F.col("timestamp")).alias("_ts_split"),
    )


def _claim_fields():
    """(quantity, price, timestamp parts, validity) over the parsed columns."""
    quantity, price = finite(F.col("_q_value")), finite(F.col("_p_value"))
    ts_ok = split_is_valid(F.col("_ts_split"), F.col("timestamp"))
    valid = F.coalesce(~_any_null(RAW_CLAIM_FIELDS) & (quantity > 0) & (price >= 0) & ts_ok, F.lit(False))
    return quantity, price, ts_ok, valid


def _claim_reason(quantity: Column, price: Column, ts_ok: Column) -> Column:
    return (
        F.when(_any_null(RAW_CLAIM_FIELDS), F.lit(MISSING_FIELD))
        .when(quantity.isNull() | price.isNull(), F.lit(BAD_NUMBER))
        .when((quantity <= 0) | (price < 0), F.lit(OUT_OF_RANGE))
        .when(~ts_ok, F.lit(BAD_TIMESTAMP))
    )


def revert_validity(raw: DataFrame) -> DataFrame:
    """Raw revert rows with one boolean column ``valid`` (the clean_reverts rule)."""
    _, valid, _ = _revert_fields()
    return _parsed_reverts(raw).select(*[F.col(c) for c in raw.columns], valid.alias("valid"))


def annotate_claims(raw: DataFrame) -> DataFrame:
    """Raw claim rows with ``_quantity``, ``_price``, ``_timestamp`` and ``reason`` (null when valid).

    The parsed values come out of a one-row ``inline`` generator: the optimizer cannot inline
    a generator's output into later expressions or into a pushed-down filter, so every regex
    runs once per row however often the checks refer to the values.
    """
    quantity, price, ts_ok, valid = _claim_fields()
    return _parsed_claims(raw).select(
        *[F.col(c) for c in raw.columns],
        quantity.alias("_quantity"),
        price.alias("_price"),
        F.when(ts_ok, split_canonical(F.col("_ts_split"))).alias("_timestamp"),
        _claim_reason(quantity, price, ts_ok).alias("reason"),
    )


def valid_claims_with(raw: DataFrame, *extra: str) -> DataFrame:
    """Valid claims in the cleaned layout plus ``extra`` raw columns (such as file_name).

    The validity filter reads the parsed columns directly and runs before the projection, so
    the canonical timestamp is built for valid rows only and no check is evaluated twice.
    """
    quantity, price, _, valid = _claim_fields()
    return _parsed_claims(raw).filter(valid).select(
        F.col("id").alias("claim_id"),
        F.col("ndc"),
        F.col("npi"),
        quantity.alias("quantity"),
        price.alias("price"),
        (price / quantity).alias("unit_price"),
        split_canonical(F.col("_ts_split")).alias("timestamp"),
        *[F.col(c) for c in extra],
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Valid claims: claim_id, ndc, npi, quantity, price, unit_price, canonical timestamp.

    A row is valid when all six fields are present, quantity and price are finite numbers in
    plain notation with quantity > 0 and price >= 0, and the timestamp is valid ISO 8601.
    Identifiers are copied exactly; repeated rows and ids all stay.
    """
    return valid_claims_with(raw)


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Every claim row that validation drops, unchanged, with the first rule it breaks."""
    quantity, price, ts_ok, valid = _claim_fields()
    return _parsed_claims(raw).filter(~valid).select(
        *[F.col(c) for c in raw.columns], _claim_reason(quantity, price, ts_ok).alias("reason")
    )


def _parsed_reverts(raw: DataFrame) -> DataFrame:
    return _parse_once(raw, timestamp_split(F.col("timestamp")).alias("_ts_split"))


def _revert_fields():
    ts_ok = split_is_valid(F.col("_ts_split"), F.col("timestamp"))
    valid = F.coalesce(~_any_null(RAW_REVERT_FIELDS) & ts_ok, F.lit(False))
    reason = F.when(_any_null(RAW_REVERT_FIELDS), F.lit(MISSING_FIELD)).when(~ts_ok, F.lit(BAD_TIMESTAMP))
    return ts_ok, valid, reason


def annotate_reverts(raw: DataFrame) -> DataFrame:
    """Raw revert rows with ``_timestamp`` and ``reason`` (null when valid)."""
    ts_ok, _, reason = _revert_fields()
    return _parsed_reverts(raw).select(
        *[F.col(c) for c in raw.columns], F.when(ts_ok, split_canonical(F.col("_ts_split"))).alias("_timestamp"), reason.alias("reason")
    )


def valid_reverts_with(raw: DataFrame, *extra: str) -> DataFrame:
    """Valid reverts (id, claim_id, canonical timestamp) plus ``extra`` raw columns."""
    _, valid, _ = _revert_fields()
    return _parsed_reverts(raw).filter(valid).select(
        F.col("id"), F.col("claim_id"), split_canonical(F.col("_ts_split")).alias("timestamp"), *[F.col(c) for c in extra]
    )


def clean_reverts(raw: DataFrame) -> DataFrame:
    """Valid reverts with their timestamp in canonical form; ids copied exactly."""
    return valid_reverts_with(raw)


def rejected_reverts(raw: DataFrame) -> DataFrame:
    """Every revert row that validation drops, unchanged, with its reason."""
    _, valid, reason = _revert_fields()
    return _parsed_reverts(raw).filter(~valid).select(*[F.col(c) for c in raw.columns], reason.alias("reason"))


def clean_pharmacies(raw: DataFrame) -> DataFrame:
    """Distinct (npi, chain) pairs of the pharmacy rows whose id is not blank.

    Ids and chain names are kept exactly as given; a null chain is a value of its own, and a
    pharmacy under several chains keeps one row per chain.
    """
    return (
        raw.select(F.col("id").alias("npi"), F.col("chain"))
        .filter(F.col("npi").isNotNull() & ~F.col("npi").rlike(r"^\s*$"))
        .distinct()
    )


__all__ = [
    "MISSING_FIELD",
    "BAD_NUMBER",
    "OUT_OF_RANGE",
    "BAD_TIMESTAMP",
    "annotate_claims",
    "annotate_reverts",
    "revert_validity",
    "clean_claims",
    "clean_reverts",
    "clean_pharmacies",
    "rejected_claims",
    "rejected_reverts",
    "valid_claims_with",
    "valid_reverts_with",
]

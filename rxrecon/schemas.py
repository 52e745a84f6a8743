"""Schemas of the raw inputs, the cleaned tables and the reports."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(ddl: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in ddl])


# Raw inputs: every field is text, typed later by validation.
RAW_CLAIM_FIELDS = ["id", "ndc", "npi", "quantity", "price", "timestamp"]
RAW_REVERT_FIELDS = ["id", "claim_id", "timestamp"]

RAW_CLAIMS = _schema(
    [(name, StringType()) for name in RAW_CLAIM_FIELDS]
    + [("note", StringType()), ("file_name", StringType()), ("file_time", TimestampNTZType())]
)
RAW_REVERTS = _schema(
    [(name, StringType()) for name in RAW_REVERT_FIELDS]
    + [("file_name", StringType()), ("file_time", TimestampNTZType())]
)
RAW_PHARMACIES = _schema([("id", StringType()), ("chain", StringType())])

# Cleaned tables.
PHARMACIES = _schema([("npi", StringType()), ("chain", StringType())])
CLAIMS = _schema(
    [
        ("claim_id", StringType()),
        ("ndc", StringType()),
        ("npi", StringType()),
        ("quantity", DoubleType()),
        ("price", DoubleType()),
        ("unit_price", DoubleType()),
        ("timestamp", StringType()),
    ]
)
CLAIM_COLUMNS = [f.name for f in CLAIMS.fields]
CLAIMS_WITH_CHAIN = StructType(CLAIMS.fields + [StructField("chain", StringType(), True)])
CLAIM_CHAIN_COLUMNS = CLAIM_COLUMNS + ["chain"]
REVERTS = _schema([("id", StringType()), ("claim_id", StringType()), ("timestamp", StringType())])
MATCHED_REVERTS = StructType(REVERTS.fields + [StructField("npi", StringType(), True), StructField("chain", StringType(), True)])

# Reports.
METRICS = _schema(
    [
        ("npi", StringType()),
        ("ndc", StringType()),
        ("fills", LongType()),
        ("reverted", LongType()),
        ("avg_price", DoubleType()),
        ("total_price", DoubleType()),
    ]
)
CHAIN_PRICE = StructType([StructField("name", StringType(), True), StructField("avg_price", DoubleType(), True)])
CHEAPEST_CHAINS = _schema([("ndc", StringType()), ("chain", ArrayType(CHAIN_PRICE, True))])
COMMON_QUANTITIES = _schema([("ndc", StringType()), ("most_prescribed_quantity", ArrayType(DoubleType(), True))])

__all__ = [name for name in dir() if name.isupper()]

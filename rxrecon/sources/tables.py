"""Decoded input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_claim_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw claim rows: id, ndc, npi, quantity, price, timestamp, note (all text), file_name, file_time."""
    return read_table(spark, base_dir, "claim_events")


def read_revert_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw revert rows: id, claim_id, timestamp (text), file_name, file_time."""
    return read_table(spark, base_dir, "revert_events")


def read_pharmacy_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pharmacy rows: id, chain and ignored extra columns."""
    return read_table(spark, base_dir, "pharmacy_list")

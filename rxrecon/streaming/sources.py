"""Streaming sources: raw event rows landing as Parquet files in a folder.

Files are taken in landing order, at most ``max_files_per_trigger`` per micro-batch, so a
folder filled delivery by delivery is processed in delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxrecon import schemas


def claim_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw claim rows as a stream."""
    return spark.readStream.schema(schemas.RAW_CLAIMS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def revert_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw revert rows as a stream."""
    return spark.readStream.schema(schemas.RAW_REVERTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

"""Report and snapshot sinks.

Reports are JSON Lines part files with every field present (nulls written as ``null``), floats
at full precision, in a folder per report. Each write makes a new version beside the old ones and then adds
it to the report's list of commits. Readers take the newest committed version, so they see the old report or
the new one, and a failed write changes nothing.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

LAYOUTS = ("lines", "array")


def write_json_report(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    compression: str = "none",
    layout: str = "lines",
    shard_rows: int = 100_000,
) -> None:
    """Write ``df`` as JSON with explicit nulls, as the new version of the report ``path``; rows sorted by ``order_by``.

    ``layout="lines"``: JSON Lines part files in global sort order (a range-partitioned sort).
    ``layout="array"``: JSON arrays of at most about ``shard_rows`` records, each array sorted,
    one per ``_shard=N`` folder; the shards are ranges of the sort columns, so their arrays in the order
    of N are in sort order too, and no task gathers more than about a shard.
    ``compression``, such as "gzip", is Spark's name of a codec for the files; they are read back the same way.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    path, version = path.rstrip("/"), f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if layout == "lines":
        out = df.orderBy(*order_by) if order_by else df
        out.write.option("ignoreNullFields", False).json(f"{path}/{version}", compression=compression)
        _commit(df.sparkSession, path, version)
        return
    columns = df.columns
    keys = list(order_by or columns)
    shards = max(1, math.ceil(df.count() / shard_rows))
    ranges = df.repartitionByRange(shards, *keys).withColumn("_shard", F.spark_partition_id())
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*columns).alias("_row"))))
    arrays = ranges.groupBy("_shard").agg(F.transform(ordered, lambda e: e["_row"]).alias("_rows"))
    text = arrays.select("_shard", F.to_json("_rows", {"ignoreNullFields": "false"}).alias("value"))
    text.repartition("_shard").write.partitionBy("_shard").text(f"{path}/{version}", compression=compression)
    _commit(df.sparkSession, path, version)


def _commit(spark: SparkSession, path: str, version: str) -> None:
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(f"{path}/commits")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the report's newest committed version; an error if there is none."""
    path = path.rstrip("/")
    return f"{path}/{spark.read.text(f'{path}/commits').agg(F.max('value')).first()[0]}"


def read_json_report(spark: SparkSession, path: str, schema: StructType, layout: str = "lines") -> DataFrame:
    """Read the newest complete version of a report written by ``write_json_report``."""
    path = current_version(spark, path)
    if layout == "array":
        arrays = spark.read.text(path).select(F.from_json("value", ArrayType(schema)).alias("_rows"))
        return arrays.select(F.inline("_rows"))
    return spark.read.schema(schema).json(path)


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing ``path``; text keeps its outer spaces, quotes are doubled."""
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**options).csv(path)


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON records with explicit nulls, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)

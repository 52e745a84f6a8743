"""Delivered pharmacy CSV files whose headers differ in order and case.

Spark's CSV reader aligns the files of one read by position, so files headed ``id,chain`` and
``chain,id`` would silently swap values. The scan therefore reads each file's header first,
groups the files by header and reads each group once with Spark's CSV reader (quoted fields,
doubled quotes, multi-line values), picking the id and chain columns by position; the groups
are combined with a union. Only the small (file, header) list reaches the driver.

Header names compare case-insensitively; the id column is ``id``, else ``npi``; the chain column
is ``chain``; other columns are ignored. A file without them fails the job, naming it. Empty
fields give null and values are not trimmed; nor are names, so a header of blanks or `` id`` fails as well. A byte-order
mark and empty lines before the header are ignored; files without any text are skipped.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rxrecon.sources.paths import file_name, readable

PHARMACY_FILE_SCHEMA = StructType(
    [StructField("file_name", StringType(), True), StructField("id", StringType(), True), StructField("chain", StringType(), True)]
)


def header_columns(path: str, header_line: str) -> tuple[int, int, int]:
    """(id position, chain position, column count) of a header line; raises when a column is missing."""
    names = [n.lower() for n in next(csv.reader(io.StringIO(header_line)), [])]
    id_pos = names.index("id") if "id" in names else (names.index("npi") if "npi" in names else -1)
    chain_pos = names.index("chain") if "chain" in names else -1
    if id_pos < 0 or chain_pos < 0:
        raise ValueError(f"{path}: pharmacy file needs an id (or npi) and a chain column, found {names}")
    return id_pos, chain_pos, len(names)


def scan_pharmacy_files(spark: SparkSession, root: str, folder: str = "pharmacies") -> DataFrame:
    """Rows of the ``*.csv`` files in ``root/folder`` as (file_name, id, chain)."""
    base = f"{root.rstrip('/')}/{folder}"
    # Each file's first line that is not empty. Lines are combined where they are read, so no file is held whole.
    lines = spark.read.option("pathGlobFilter", "*.csv").text(base).select(
        F.col("_metadata.file_path").alias("path"),
        F.regexp_replace("value", r"^\x{FEFF}", "").alias("line"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
    )
    headers = (
        lines.where("line <> ''")
        .groupBy("path")
        .agg(F.min_by("line", "place").alias("header"), F.bool_or(F.col("line").rlike(r"\S")).alias("has_text"))
        .where("has_text")
        .collect()
    )
    groups: dict[tuple[int, int, int], list[str]] = {}
    for row in headers:
        groups.setdefault(header_columns(row["path"], row["header"]), []).append(readable(row["path"]))
    parts = []
    for (id_pos, chain_pos, width), paths in groups.items():
        schema = StructType([StructField(f"c{i}", StringType(), True) for i in range(width)])
        frame = spark.read.csv(paths, schema=schema, header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE")
        parts.append(
            frame.select(
                file_name(folder).alias("file_name"),
                F.when(F.col(f"c{id_pos}") != "", F.col(f"c{id_pos}")).alias("id"),
                F.when(F.col(f"c{chain_pos}") != "", F.col(f"c{chain_pos}")).alias("chain"),
            )
        )
    if not parts:
        return spark.createDataFrame([], PHARMACY_FILE_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

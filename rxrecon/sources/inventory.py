"""Inventory of delivered files: which files the scans leave unread, and why.

The scans read ``claims/*.json``, ``reverts/*.json`` and ``pharmacies/*.csv`` directly in their
folders. Anything else is reported so that misplaced or truncated uploads are noticed:
``folder`` (outside the three folders), ``nested`` (in a deeper folder), ``extension`` (wrong
file type) or ``blank`` (empty or white-space text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Delivery folders and the file extension each one's scan reads.
SCANNED_FOLDERS = {"claims": ".json", "reverts": ".json", "pharmacies": ".csv"}


def skipped_files(files: DataFrame) -> DataFrame:
    """Files of ``files`` (file_name relative to the delivery root, is_blank) that no scan reads."""
    folder = F.substring_index("file_name", "/", 1)
    rest = F.expr("substring(file_name, length(substring_index(file_name, '/', 1)) + 2)")
    in_folder = F.col("file_name").contains("/") & folder.isin(*SCANNED_FOLDERS)
    extension = F.lit(None).cast("string")
    for name, ext in SCANNED_FOLDERS.items():
        extension = F.when(folder == name, F.lit(ext)).otherwise(extension)
    reason = (
        F.when(~in_folder, F.lit("folder"))
        .when(rest.contains("/"), F.lit("nested"))
        .when(~F.col("file_name").endswith(extension), F.lit("extension"))
        .when(F.col("is_blank"), F.lit("blank"))
    )
    return files.select("file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def files_of_lines(lines: DataFrame) -> DataFrame:
    """(file_name, is_blank) of a table of file lines (file_name, line_no, line)."""
    return lines.groupBy("file_name").agg(F.min(F.col("line").rlike(r"^\s*$")).alias("is_blank"))

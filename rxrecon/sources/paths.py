"""Names and paths of the files behind a scan's rows."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(folder: str) -> Column:
    """``folder/NAME`` of each row's file. Spark keeps file paths URL-encoded, names are given as they are."""
    encoded = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return F.concat(F.lit(folder + "/"), F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))))


def readable(path: str) -> str:
    """The path to read again for a ``_metadata.file_path``: decoded, and safe from being taken for a pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", unquote(path))

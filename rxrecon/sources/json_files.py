"""Delivered event files: JSON arrays and JSON Lines mixed in one folder.

Only ``*.json`` files directly in the folder are read (not ``.jsonl``, not ``.json.partial``,
not files in deeper folders; Spark itself skips names starting with ``_`` or ``.``). Empty or
white-space files are skipped. When a file's trimmed text starts with ``[`` and is one JSON
array, each element is a record; otherwise every non-blank trimmed line is one JSON value and
one record, so a line holding an array is a single non-object record. ``NaN`` and ``Infinity``
are numbers. Text that is not JSON fails the job with the file's name, so a cut-off upload
cannot shrink totals unnoticed.

Each record becomes one row with ``is_object`` and the requested fields as text: a string's
content, a number's literal text exactly as written (``3.0e1`` stays ``3.0e1``), other values
as compact JSON text, null when null or missing. Keys match case-sensitively.

Files whose lines are all plain objects, as most large feeds are, go through Spark's JSON reader, which splits them
across tasks. A first pass over the lines finds them. Other files are read whole (one file per task) and decoded
in Arrow batches with the standard ``json`` module. Both ways give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from rxrecon.sources.paths import file_name, readable


def record_schema(fields: list[str]) -> StructType:
    """Schema of scanned records: file_name, is_object, then each field as text."""
    return StructType(
        [StructField("file_name", StringType(), True), StructField("is_object", BooleanType(), True)]
        + [StructField(name, StringType(), True) for name in fields]
    )


LAYOUTS = ("auto", "lines", "array")

# Holds the text of a line that is no JSON object.
BROKEN = "_broken_line"
JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": BROKEN}


def _line_kind(line: Column, fields: list[str]) -> Column:
    """What a line is to Spark's JSON reader: a 'record', 'broken', or 'other' where the reader would not do. Null if blank.

    The reader takes a line for a record even if more text follows the object, so a record must also be the only
    element of the array that brackets around the line make. Objects inside fields and the number names that only
    Spark knows are left to the other decoder.
    """
    text_fields = [StructField(name, StringType(), True) for name in fields]
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), ArrayType(StructType(text_fields)), JSON_OPTIONS)
    alone = F.from_json(line, StructType([*text_fields, StructField(BROKEN, StringType(), True)]), JSON_OPTIONS)
    plain = ~line.rlike(r"INF|\]\s*\S+\s*$")
    for name in fields:
        plain = plain & ~F.coalesce(alone[name].rlike(r"^[\[{]"), F.lit(False))
    is_object = line.rlike(r"^\s*\{")
    whole = F.coalesce(F.size(elements) == 1, F.lit(False))
    return (
        F.when(line.rlike(r"^\s*$"), F.lit(None))
        .when(is_object & whole & plain, "record")
        .when(is_object & ~whole & alone[BROKEN].isNotNull(), "broken")
        .otherwise("other")
    )


def _by_reader(spark: SparkSession, base: str, fields: list[str], kinds: list[str]) -> tuple[list[str], list[str]]:
    """The ``*.json`` files of ``base`` all of whose lines are of these ``kinds``, and the others."""
    lines = spark.read.option("pathGlobFilter", "*.json").text(base, lineSep="\n")
    fits = F.coalesce(_line_kind(F.col("value"), fields).isin(kinds), F.lit(True))
    files = lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.bool_and(fits).alias("fits")).collect()
    return tuple([readable(r.path) for r in files if r.fits == wanted] for wanted in (True, False))


def _read_lines(spark: SparkSession, paths: list[str], folder: str, fields: list[str]) -> DataFrame:
    """The lines of JSON Lines files as records, numbers as written; BROKEN holds those that are no JSON."""
    schema = StructType([StructField(name, StringType(), True) for name in [*fields, BROKEN]])
    rows = spark.read.schema(schema).options(**JSON_OPTIONS).json(paths, lineSep="\n")
    return rows.select(file_name(folder).alias("file_name"), F.col(BROKEN).isNull().alias("is_object"), *fields, BROKEN)


def _record_decoder(fields: list[str], layout: str = "auto", strict: bool = True, keep_broken: bool = False):
    """A mapInPandas function turning (file_name, text) rows into record rows.

    ``auto``: a row is a whole file, read as one array or as JSON Lines (see the module).
    ``lines``: a row is one line of a file and holds one JSON value.
    ``array``: a row is a whole file that must be one JSON array.
    With ``strict=False`` text that is not JSON is dropped (a bad line, or a whole bad array
    file) instead of failing the job. With ``keep_broken``, lines that are no JSON object are returned in the column BROKEN.

    Defined in a closure so that the code travels with the task.
    """
    import json

    import pandas as pd

    broken = BROKEN

    class Literal(str):
        """A number kept as the text it was written with."""

    def to_text(value):
        if value is None:
            return None
        text = str(value) if isinstance(value, str) else dump(value)
        # Half of a surrogate pair is no character; Spark's reader makes it a question mark, too.
        return text.encode("utf-8", "replace").decode()

    def dump(value):
        if isinstance(value, Literal):
            return str(value)
        if isinstance(value, bool):
            return "true" if value else "false"
        if value is None:
            return "null"
        if isinstance(value, str):
            return json.dumps(value, ensure_ascii=False)
        if isinstance(value, list):
            return "[" + ",".join(dump(v) for v in value) + "]"
        if isinstance(value, dict):
            return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(v) for k, v in value.items()) + "}"
        return json.dumps(value)

    def loads(text):
        return json.loads(text, parse_int=Literal, parse_float=Literal, parse_constant=Literal)

    def records(name, text):
        stripped = text.strip()
        if not stripped:
            return []
        if layout == "lines":
            try:
                return [loads(stripped)]
            except ValueError as err:
                if not strict:
                    return []
                raise ValueError(f"{name}: a line is not JSON ({err})") from None
        if layout == "array":
            try:
                whole = loads(stripped)
            except ValueError as err:
                if not strict:
                    return []
                raise ValueError(f"{name}: not a JSON array ({err})") from None
            if not isinstance(whole, list):
                if not strict:
                    return []
                raise ValueError(f"{name}: not a JSON array")
            return whole
        if stripped.startswith("["):
            try:
                whole = loads(stripped)
            except ValueError:
                whole = None
            if isinstance(whole, list):
                return whole
        out = []
        for line_no, line in enumerate(stripped.split("\n"), start=1):
            line = line.strip()
            if not line:
                continue
            try:
                out.append(loads(line))
            except ValueError as err:
                if not strict:
                    continue
                raise ValueError(f"{name}: line {line_no} is not JSON ({err})") from None
        return out

    def decode_lines(batches):
        for batch in batches:
            rows = []
            for name, line in zip(batch["file_name"], batch["value"]):
                if not line.strip():
                    continue
                found = records(name, line)
                if found and isinstance(found[0], dict):
                    rows.append([name, True, *(to_text(found[0].get(f)) for f in fields), None])
                else:
                    rows.append([name, False, *[None] * len(fields), line])
            yield pd.DataFrame(rows, columns=["file_name", "is_object", *fields, broken])

    def decode(batches):
        names = ["file_name", "is_object"] + fields
        for batch in batches:
            rows = []
            for name, text in zip(batch["file_name"], batch["value"]):
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
                for rec in records(name, text or ""):
                    if isinstance(rec, dict):
                        rows.append([name, True] + [to_text(rec.get(f)) for f in fields])
                    else:
                        rows.append([name, False] + [None] * len(fields))
            yield pd.DataFrame(rows, columns=names)

    return decode_lines if keep_broken else decode


def scan_event_files(
    spark: SparkSession, root: str, folder: str, fields: list[str], layout: str = "auto", strict: bool = True
) -> DataFrame:
    """Raw records of the ``*.json`` files in ``root/folder``; file_name is ``folder/NAME.json``.

    ``layout="auto"`` detects arrays and JSON Lines per file; only files of plain objects, one per line, are split
    across tasks. ``layout="lines"`` splits all files: they
    are read line by line across tasks and each non-blank line is one record. ``layout="array"``
    reads each file whole and requires one JSON array. ``strict=False`` drops text that is not
    JSON instead of failing. A missing folder is an error; an empty folder gives no rows.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    base = f"{root.rstrip('/')}/{folder}"
    schema = record_schema(fields)
    plain, others = _by_reader(spark, base, fields, ["record"]) if layout == "auto" else ([], [base])
    parts = [_read_lines(spark, plain, folder, fields).drop(BROKEN)] if plain else []
    if others:
        files = spark.read.option("pathGlobFilter", "*.json").text(others, wholetext=(layout != "lines"))
        named = files.select(file_name(folder).alias("file_name"), F.col("value"))
        parts.append(named.mapInPandas(_record_decoder(fields, layout, strict), schema))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def scan_damaged_lines(spark: SparkSession, root: str, folder: str, fields: list[str]) -> DataFrame:
    """The lines of JSON Lines files of which some are damaged, for example because an upload broke off.

    Each line that is one whole JSON object is a record as in ``scan_event_files``. Any other line that is not blank has null
    fields, and its text in the column ``_broken_line``. Only a newline ends a line.
    """
    base = f"{root.rstrip('/')}/{folder}"
    schema = StructType([*record_schema(fields).fields, StructField(BROKEN, StringType(), True)])
    plain, others = _by_reader(spark, base, fields, ["record", "broken"])
    parts = [_read_lines(spark, plain, folder, fields)] if plain else []
    if others:
        lines = spark.read.text(others, lineSep="\n").select(file_name(folder).alias("file_name"), "value")
        parts.append(lines.mapInPandas(_record_decoder(fields, "lines", strict=False, keep_broken=True), schema))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def load_damaged_lines(scanned: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the result of ``scan_damaged_lines`` and return its records, and its quarantine of (file_name, line)."""
    path = f"{table_dir.rstrip('/')}/lines"
    scanned.write.mode("append").parquet(path)
    lines = scanned.sparkSession.read.parquet(path)
    records = lines.where("is_object").drop("is_object", BROKEN)
    return records, lines.where("not is_object").select("file_name", F.col(BROKEN).alias("line"))


def object_records(scanned: DataFrame, fields: list[str]) -> DataFrame:
    """The object records of a scan as raw event rows (fields plus file_name)."""
    return scanned.filter(F.col("is_object")).select(*fields, "file_name")

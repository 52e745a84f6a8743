"""Compare two folders of written reports, group by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from rxrecon.plans.report_job import REPORT_NAMES, REPORT_ORDER, read_report

# Numbers are equal if they differ by at most this part of the larger one.
TOLERANCE = 1e-9


def same_value(a: Column, b: Column, kind: DataType) -> Column:
    """Whether two values of one type are equal: nulls equal each other, lists and structs element by element. Never null."""
    if isinstance(kind, DoubleType):
        equal = (a == b) | (F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)))
    elif isinstance(kind, ArrayType):
        pairs = F.zip_with(a, b, lambda x, y: same_value(x, y, kind.elementType))
        equal = (F.size(a) == F.size(b)) & F.forall(pairs, lambda same: same)
    elif isinstance(kind, StructType):
        equal = F.lit(True)
        for field in kind.fields:
            equal = equal & same_value(a[field.name], b[field.name], field.dataType)
    else:
        equal = a == b
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(equal)


def diff_tables(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    """Groups that differ: the ``keys``, change ('removed', 'added' or 'changed') and the names of the changed fields."""
    values = [f for f in earlier.schema.fields if f.name not in keys]
    old, new = (
        side.select(*keys, F.struct(*(F.col(f.name) for f in values)).alias(name)) for side, name in ((earlier, "_old"), (later, "_new"))
    )
    differing = F.array_compact(
        F.array(*(F.when(~same_value(F.col("_old")[f.name], F.col("_new")[f.name], f.dataType), F.lit(f.name)) for f in values))
    )
    change = F.when(F.col("_new").isNull(), "removed").when(F.col("_old").isNull(), "added").otherwise("changed")
    compared = old.join(new, keys, "full").select(*keys, change.alias("change"), differing.alias("fields"))
    fields = F.when(F.col("change") == "changed", F.col("fields")).otherwise(F.array().cast("array<string>"))
    return compared.where("change <> 'changed' or size(fields) > 0").withColumn("fields", fields)


def diff_reports(spark: SparkSession, earlier_dir: str, later_dir: str) -> DataFrame:
    """(report, npi, ndc, change, fields) over all three reports of two output folders; npi is null outside the metrics."""
    parts = []
    for name in REPORT_NAMES:
        found = diff_tables(read_report(spark, earlier_dir, name), read_report(spark, later_dir, name), REPORT_ORDER[name])
        npi = F.col("npi") if "npi" in found.columns else F.lit(None).cast("string")
        parts.append(found.select(F.lit(name).alias("report"), npi.alias("npi"), "ndc", "change", "fields"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

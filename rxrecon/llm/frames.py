"""Helpers shared by the corpus operators: per-document Python on Arrow batches, stored stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rxrecon.session import checkpoint_root

# A table of at most this many rows and bytes is sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
# A key with more than this share of all rows is joined by broadcast; there are at most HEAVY_KEYS such keys.
HEAVY_KEYS = 10_000
# Python works on at most so many bytes of text at a time, or on one longer text.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes of the binary column ``text``; at least one, even if it has no rows."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().cumsum() // size
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    rows: Callable[..., dict[str, object]],
    fields: list[StructField],
    extra: list[str] | None = None,
    carry: bool = False,
) -> DataFrame:
    """Run ``rows(ids, texts)`` on batches of documents and return what it makes.

    ``texts`` are UTF-8 bytes or None; columns named in ``extra`` follow as further arguments. The
    function returns a dict of equally long columns: the names in ``fields``, and ``id``, which keeps its
    input type. It may return any number of rows. With ``carry`` it returns one row per document, and all
    columns of ``docs`` stay with it as the struct ``row``, where their names cannot clash.
    """
    extra = extra or []
    carried = [c for c in docs.columns if c not in extra] if carry else []
    frame = docs.select(
        docs[id_col].alias("id"),
        docs[text_col].cast("string").cast("binary").alias("text"),
        *(docs[c].alias(f"extra_{i}") for i, c in enumerate(extra)),
        # The text travels once, and joins the other columns again afterwards.
        *([F.struct(F.lit(0).alias(""), *(docs[c] for c in carried if c != text_col)).alias("row")] if carry else []),
    )
    schema = StructType([frame.schema["id"], *fields, *([frame.schema["text"], frame.schema["row"]] if carry else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            made = rows(*(batch.column(i).to_pylist() for i in range(2 + len(extra))))
            arrow = to_arrow_schema(schema)
            columns = [pa.array(made[f.name], f.type) for f in list(arrow)[: 1 + len(fields)]]
            del made
            yield pa.RecordBatch.from_arrays(columns + ([batch.column(1), batch.column(batch.num_columns - 1)] if carry else []), [f.name for f in arrow])
            del columns
            pa.default_memory_pool().release_unused()

    made = frame.mapInArrow(run, schema)
    if not carry:
        return made
    text = F.col("text").cast("string").cast(docs.schema[text_col].dataType)
    row = F.struct(*((text if c == text_col else F.col("row")[c]).alias(c) for c in carried))
    return made.select("id", *(f.name for f in fields), row.alias("row"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcasting if its measured rows and bytes are within the bounds.

    ``df`` should be stored, as it is read once to measure it. A larger one is returned unmarked and
    is then joined by a shuffle, with the same result.
    """
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES else df


def join_totals(rows: DataFrame, totals: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row per ``key``; null where it has none. Nulls equal each other.

    ``size`` names the column of ``totals`` that counts the key's rows, and ``n_rows`` is their sum or more. Keys with at least
    one in HEAVY_KEYS of these rows are so few that their totals are sent to every executor, and their rows stay where they are. Only the
    other keys are shuffled, so no task gets a large part of all rows. ``totals`` and ``rows`` are read twice and should be stored.
    """
    found = [c for c in totals.columns if c != key]
    heavy = F.col(size) * HEAVY_KEYS >= n_rows
    few = F.broadcast(totals.where(heavy).select(F.col(key).alias("_key"), F.struct(*found).alias("_found")))
    tried = rows.join(few, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    rest = totals.where(~heavy).select(F.col(key).alias("_key"), F.struct(*found).alias("_found"))
    joined = tried.where("_found is null").drop("_found").join(rest, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    return tried.where("_found is not null").unionByName(joined).select(*rows.columns, "_found.*")

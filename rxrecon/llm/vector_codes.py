"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined as in k-means. Between rounds each part keeps its ``breadth`` closest entries with lower bounds of their
distances, and one outer bound for all other entries. When entries move, the bounds loosen by as much, and only
parts whose bounds no longer decide are measured again. All distances that decide are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rxrecon.llm.frames import checkpointed

SCALE = 256
# Closest entries that each part remembers at first.
BREADTH = 4
# If more than one part in WIDEN had to be measured against all entries, it remembers twice as many.
WIDEN = 50
# Beyond this, squared distances of long vectors would not fit into 64 bits.
MOST_VALUE = 1 << 27
# Vectors worked on at a time.
ROWS = 4096


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A binary column whose rows are equally long, as one row of numbers each."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(dtype).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    """The opposite of ``_matrix``."""
    rows = np.ascontiguousarray(rows)
    width = rows.nbytes // max(len(rows), 1)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _lower(distances: np.ndarray) -> np.ndarray:
    """``distances`` in two bytes each, rounded down."""
    small = np.minimum(distances, 60000.0).astype(np.float16)
    return np.where(small > distances, np.nextafter(small, np.float16(-np.inf)), small)


def squared_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``part`` to its own entries (rows x n x width) or to all (n x width)."""
    if entries.ndim == 3:
        return ((part[:, None, :] - entries) ** 2).sum(2)
    return ((part**2).sum(1)[:, None] - 2 * (part @ entries.T)) + (entries**2).sum(1)


def nearest(
    part: np.ndarray, book: np.ndarray, near: np.ndarray | None, low: np.ndarray | None, moved: np.ndarray, breadth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The closest ``breadth`` entries of each row of ``part``, their bounds and the outer one, and the nearest's squared distance.

    ``near`` and ``low`` are those of the round before, or None at first, and ``moved`` tells how far each entry has moved since. Equal
    distances go to the lower entry. The first of the remembered entries is always the nearest; the order of the others may be that of an
    earlier round. Also returns how many rows were measured against all entries.
    """
    n = len(part)
    if near is None:
        near, low = np.zeros((n, breadth), np.uint8), np.zeros((n, breadth + 1))
        far, best = np.arange(n), np.empty(n, np.int64)
    else:
        had, near = near.shape[1], near.copy()
        low = low.astype(np.float64)
        low[:, :had] -= moved[near]
        low[:, had] -= moved.max()
        if breadth < had:
            low = np.column_stack([low[:, :breadth], low[:, breadth:].min(1)])
            near = near[:, :breadth]
        elif breadth > had:  # the nearest entry fills the new places, where it does no harm
            low = np.column_stack([low[:, :had], np.full((n, breadth - had), np.inf), low[:, had]])
            near = np.column_stack([near, np.repeat(near[:, :1], breadth - had, 1)])
        best = squared_distances(part, book[near[:, :1]])[:, 0]
        low[:, 0] = np.sqrt(best) * (1 - 1e-9)
        # A bound decides only if it is clearly larger, so that ties and rounding always lead to integers.
        unsure = np.flatnonzero(np.sqrt(best) * (1 + 1e-9) >= low[:, 1:].min(1))
        listed = np.sort(near[unsure], 1)
        exact = squared_distances(part[unsure], book[listed])
        order = np.argsort(exact, 1, kind="stable")
        exact = np.take_along_axis(exact, order, 1)
        near[unsure], best[unsure] = np.take_along_axis(listed, order, 1), exact[:, 0]
        low[unsure, :breadth] = np.sqrt(exact) * (1 - 1e-9)
        far = unsure[np.sqrt(exact[:, 0]) * (1 + 1e-9) >= low[unsure, breadth]]
    if len(far):
        exact = squared_distances(part[far], book)
        order = np.argsort(exact, 1, kind="stable")[:, : breadth + 1]
        exact = np.take_along_axis(exact, order, 1)
        best[far] = exact[:, 0]
        near[far] = order[:, :breadth]
        low[far] = np.inf
        low[far, : exact.shape[1]] = np.sqrt(exact) * (1 - 1e-9)
    return near, _lower(low), best, len(far)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, parts: int, keep: list[str]) -> tuple[DataFrame, type]:
    """(id, kept columns, values) of the usable vectors, and the number type that holds all their values."""
    column = F.col("values")
    usable = column.isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    row = F.struct(*(vectors[c] for c in keep))
    frame = vectors.select(vectors[id_col].alias("id"), row.alias("row"), vectors[vector_col].cast("array<double>").alias("values")).where(usable)
    length = F.size("values")
    least, most, value = frame.agg(F.min(length), F.max(length), F.max(F.array_max(F.transform("values", F.abs)))).first()
    if least != most or (most or 0) % parts:
        raise ValueError(f"vectors must be equally long, in {parts} equal parts; lengths range from {least} to {most}")
    if (value or 0) * SCALE >= MOST_VALUE:
        raise ValueError(f"vector components must be below {MOST_VALUE // SCALE}; the largest is {value}")
    return frame, np.int16 if (value or 0) * SCALE < 2**15 - 1 else np.int32


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2,
    keep: list[str] | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """Return (id, row, code, error) for every usable vector, and the codebooks (parts x entries x width).

    Vectors that are null or hold a null, NaN or infinity are left out. Components count as the integer below 256 times their value. All
    vectors must be equally long and divide into ``parts`` equal parts. The codebooks start as the parts of the ``entries`` vectors (256 at most)
    with the smallest ids, null ids last and rows that share an id in the order of their components; fewer vectors make fewer
    entries. ``code`` holds one byte per part, and ``error`` is the squared distance between vector and code. ``row`` is a struct of the
    columns named in ``keep``, by default the id. Without usable vectors there are no rows, and the codebooks are empty.
    """
    frame, dtype = _whole_numbers(vectors, id_col, vector_col, parts, keep or [id_col])
    first = frame.orderBy(F.col("id").asc_nulls_last(), "values").limit(entries).select("values").collect()
    books = np.floor(np.array([r[0] for r in first]) * SCALE).astype(np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    state, moved, breadth = frame, np.zeros(books.shape[:2]), min(BREADTH, max(len(first), 1))
    for turn in range(rounds + 1 if first else 0):
        state = checkpointed(_assigned(state, books, moved, breadth, dtype, last=turn == rounds))
        if turn < rounds:
            books, moved = _moved_entries(state, books, dtype)
            if turn:
                measured, rows = state.agg(F.sum("error"), F.count(F.lit(1))).first()
                wide = measured * WIDEN > rows * parts
                breadth = min(2 * breadth if wide else max(2, breadth // 2), len(first))
    if not first:
        state = frame.select("id", "row", F.lit(b"").alias("near"), F.lit(0).cast("long").alias("error"))
    return state.select("id", "row", F.col("near").alias("code"), "error"), books


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray, breadth: int, dtype: type, last: bool) -> DataFrame:
    """Each vector with its nearest entries. ``error`` counts parts measured in full, or in the ``last`` round sums squared distances."""
    parts, width = len(books), books.shape[2]
    started = "near" in state.columns
    stored = [] if last else [StructField("values", BinaryType()), StructField("low", BinaryType())]
    schema = StructType([state.schema["id"], state.schema["row"], StructField("near", BinaryType()), StructField("error", LongType()), *stored])
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            column = {n: batch.column(i) for i, n in enumerate(names)}
            if started:
                values = _matrix(column["values"], dtype)
                had = _matrix(column["near"], np.uint8).reshape(len(batch), parts, -1)
                low = _matrix(column["low"], np.float16).reshape(len(batch), parts, -1)
            else:
                values = np.floor(column["values"].flatten().to_numpy() * SCALE).astype(dtype).reshape(len(batch), -1)
            # Sums of squares of two-byte values are exact in float64, where products of matrices are faster.
            number = np.float64 if dtype is np.int16 and width < 2**20 else np.int64
            exact = values.astype(number).reshape(len(batch), parts, width)
            made = [
                nearest(exact[:, p], books[p].astype(number), had[:, p] if started else None, low[:, p] if started else None, moved[p], breadth)
                for p in range(parts)
            ]
            near = np.stack([m[0] for m in made], 1)
            error = np.sum([m[2] for m in made], 0).astype(np.int64) if last else np.full(len(batch), 0)
            if not last:
                error[0] = sum(m[3] for m in made)
            columns = [column["id"], column["row"], _binary(near[:, :, 0] if last else near), pa.array(error)]
            if not last:
                columns += [_binary(values), _binary(np.stack([m[1] for m in made], 1))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return state.mapInArrow(run, schema)


def _moved_entries(state: DataFrame, books: np.ndarray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks with each entry at the mean of its parts, rounded down, and how far each entry moved.

    Each task adds up its own vectors, so one row per entry and task is shuffled and one per entry reaches the driver.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), dtype).reshape(len(batch), parts, width)
            near = _matrix(batch.column(1), np.uint8).reshape(len(batch), parts, -1)[:, :, 0]
            for p in range(parts):
                np.add.at(sums[p], near[:, p], values[:, p].astype(np.int64))
                counts[p] += np.bincount(near[:, p], minlength=entries)
        used = np.flatnonzero(counts.ravel())
        columns = {"entry": used, "n": counts.ravel()[used], **{f"s{i}": sums[:, :, i].ravel()[used] for i in range(width)}}
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    names = ["n", *(f"s{i}" for i in range(width))]
    partial = state.select("values", "near").mapInArrow(run, ", ".join(f"{n} long" for n in ["entry", *names]))
    after = books.copy()
    for entry, n, *total in partial.groupBy("entry").agg(*(F.sum(c) for c in names)).collect():
        after[entry // entries, entry % entries] = [s // n for s in total]
    return after, np.sqrt(((after - books) ** 2).sum(2)) * (1 + 1e-9)

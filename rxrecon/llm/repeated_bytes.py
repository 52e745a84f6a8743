"""Removal of byte strings that a document with a smaller id already holds.

A suffix array of a whole corpus fits in no task, so suffixes are sorted where they can match: every string of LENGTH
bytes holds an anchor, the window of ANCHOR bytes with the smallest hash, and equal strings hold the same one. Anchors
that several documents share are brought together with the bytes around them. There, the suffixes that start at
an anchor are sorted with their common-prefix lengths, and so are the texts before it, read backwards. The
intervals of both orders at fitting depths give the groups of equal strings, with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from rxrecon.llm.frames import broadcast_if_small, checkpointed, map_texts

LENGTH = 50
ANCHOR = 16
BEFORE = LENGTH - ANCHOR
AROUND = BEFORE + LENGTH
PLACE_BITS = 24
# A group of anchors that one task sorts comes from about so many bytes of text.
GROUP_BYTES = 8 << 20
NO_ID = -(2**63)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors of one text; none if it is shorter than LENGTH."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    step = 2**PLACE_BITS - LENGTH
    for base in range(0, max(len(text) - LENGTH + 1, 0), step):
        value = np.frombuffer(text, np.uint8, min(len(text) - base, step + LENGTH - 1), base).astype(np.uint64) + np.uint64(1)
        size, factor = 1, 0x9E3779B97F4A7C15
        while size < ANCHOR:  # the hash of 2n bytes from those of their halves
            value = value[:-size] * np.uint64(factor) + value[size:]
            size, factor = 2 * size, factor * factor % 2**64
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        value = (value >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(value), dtype=np.uint64)
        size = 1
        while 2 * size <= BEFORE + 1:  # the smallest of each 2n values from those of their halves
            value, size = np.minimum(value[:-size], value[size:]), 2 * size
        rest = BEFORE + 1 - size
        value = np.minimum(value[: len(value) - rest], value[rest:])
        value = value[np.concatenate([[True], value[1:] != value[:-1]])]
        places.append((value & np.uint64(2**PLACE_BITS - 1)).astype(np.int64) + base)
        hashes.append((value >> np.uint64(PLACE_BITS)).astype(np.int64))
    return np.concatenate(places), np.concatenate(hashes)


def _packed(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(group, compressed rows) of each group; ``unpacked`` gives the columns back."""
    order = np.argsort(groups, kind="stable")
    at = np.flatnonzero(np.diff(groups[order], prepend=-(2**62)))
    press = zstandard.ZstdCompressor(level=3)
    for part in np.split(order, at[1:]) if len(order) else []:
        yield int(groups[part[0]]), press.compress(b"".join(np.ascontiguousarray(c[part]).tobytes() for c in columns))


def _unpacked(payloads: list[bytes], *kinds: tuple[type, int]) -> list[np.ndarray]:
    """The columns of packed rows, each given by its type and width."""
    found: list[list[np.ndarray]] = [[np.empty((0, width), kind)] for kind, width in kinds]
    row = sum(np.dtype(kind).itemsize * width for kind, width in kinds)
    for payload in payloads:
        data, at = zstandard.ZstdDecompressor().decompress(payload), 0
        for into, (kind, width) in zip(found, kinds):
            into.append(np.frombuffer(data, kind, len(data) // row * width, at).reshape(-1, width))
            at += into[-1].nbytes
    return [np.concatenate(f) if width > 1 else np.concatenate(f)[:, 0] for f, (_, width) in zip(found, kinds)]


def _sorted_order(rows: np.ndarray) -> np.ndarray:
    """The order that sorts equally long byte rows, compared eight bytes at a time."""
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    return np.lexsort(wide.view(">u8").T[::-1])


def _depth_groups(rows: np.ndarray) -> np.ndarray:
    """Sort equally long byte rows; entry [d, i] numbers the interval of row i in which all share their first d bytes."""
    order = _sorted_order(rows)
    ordered = rows[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    found = np.zeros((rows.shape[1] + 1, len(rows)), np.int32)
    for depth in range(rows.shape[1] + 1):
        found[depth, order[1:]] = np.cumsum(common < depth)
    return found


def earlier_copies(ids: np.ndarray, places: np.ndarray, ends: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, start, end) of the bytes near each anchor that lie in a string which starts in a smaller id's text too.

    ``around`` holds the bytes from BEFORE before each anchor to LENGTH after its start, ``ends`` the texts' lengths.
    """
    order = np.argsort(ids, kind="stable")
    ids, places, ends, around = ids[order], places[order], ends[order], around[order]
    after, before = _depth_groups(around[:, BEFORE:]), _depth_groups(around[:, BEFORE - 1 :: -1])
    first, last = np.full(len(ids), -1), np.full(len(ids), -1)
    for shift in range(BEFORE + 1):  # strings that start so many bytes before the anchor
        whole = np.flatnonzero((places >= shift) & (places - shift + LENGTH <= ends))
        key = after[LENGTH - shift, whole].astype(np.int64) * (len(ids) + 1) + before[shift, whole]
        _, smallest, group = np.unique(key, return_index=True, return_inverse=True)
        again = whole[ids[whole[smallest[group]]] < ids[whole]]
        last[again] = np.where(last[again] < 0, places[again] - shift + LENGTH, last[again])
        first[again] = places[again] - shift
    hit = first >= 0
    return ids[hit], first[hit], last[hit]


def _shared_anchors(docs: DataFrame, groups: int) -> DataFrame:
    """(_id, _anchors): the hashes of each document's anchors that another document has too."""

    def pack(ids, texts):
        found = [np.unique(anchors(t)[1]) if t else np.empty(0, np.int64) for t in texts]
        hashes, owners = np.concatenate([np.empty(0, np.int64), *found]), np.repeat(np.array(ids, np.int64), [len(f) for f in found])
        made = list(_packed(hashes % groups, hashes, owners))
        return {"id": [0] * len(made), "group": [g for g, _ in made], "payload": [p for _, p in made]}

    def shared(table: pa.Table) -> pa.Table:
        hashes, ids = _unpacked(table["payload"].to_pylist(), (np.int64, 1), (np.int64, 1))
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], ids[order]
        start = np.flatnonzero(np.diff(hashes, prepend=-1))
        if len(start):
            several = np.minimum.reduceat(ids, start) < np.maximum.reduceat(ids, start)
            keep = np.repeat(several, np.diff(start, append=len(hashes)))
            hashes, ids = hashes[keep], ids[keep]
        return pa.table({"id": ids, "hash": hashes})

    packed = map_texts(docs, "id", "text", pack, [StructField("group", LongType()), StructField("payload", BinaryType())])
    found = packed.groupBy("group").applyInArrow(shared, "id long, hash long")
    return found.groupBy(F.col("id").alias("_id")).agg(F.collect_list("hash").alias("_anchors"))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts in a document with a smaller id.

    Returns (id, n_bytes, kept, removed) per row of ``docs``: ``kept`` holds the remaining UTF-8 bytes, which may break a
    character, and ``removed`` the maximal removed runs (start, end) in bytes. Strings are judged on the texts as they
    came. Ids are whole numbers; a null one counts as the smallest. Rows that share an id never remove
    each other's text, but lose what a smaller id has at the same places. Null texts count as empty.
    """
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    # A later copy of a whole text has nothing to keep and nothing to add, so it goes no further.
    keyed = texts.select("id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    several = keyed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = keyed.join(several, "digest").where("id > first").select(F.col("id").alias("_copy"), F.col("digest").alias("_digest")).distinct()
    copies = broadcast_if_small(checkpointed(copies))
    is_copy = (F.col("id") == F.col("_copy")) & (F.sha2(F.col("text").cast("binary"), 256) == F.col("_digest"))
    whole, texts = texts.join(copies, is_copy, "left_semi"), texts.join(copies, is_copy, "left_anti")
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    listed = checkpointed(_shared_anchors(texts, groups))
    holders = broadcast_if_small(checkpointed(listed.select("_id")))
    sharing = texts.join(holders, F.col("id") == F.col("_id"), "left_semi").join(listed, F.col("id") == F.col("_id"))

    def gather(ids, texts, known):
        """Per group, the bytes around shared anchors. Of equal surroundings only the smallest id's go on."""
        columns = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((0, AROUND), np.uint8)]]
        for i, text, hashes in zip(ids, texts, known):
            at, found = anchors(text)
            keep = np.isin(found, np.array(hashes))
            at, found = at[keep], found[keep]
            padded = np.frombuffer(bytes(BEFORE) + text + bytes(LENGTH), np.uint8)
            around = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at]
            for into, column in zip(columns, (found, np.full(len(at), i), at, np.full(len(at), len(text)), around)):
                into.append(column)
        hashes, owners, at, ends, around = map(np.concatenate, columns)
        inner = (at >= BEFORE) & (at + LENGTH <= ends)
        order = np.argsort(owners, kind="stable")
        order = order[_sorted_order(np.column_stack([inner.astype(np.uint8), around[:, :]])[order])] if len(order) else order
        same = np.zeros(len(order), bool)
        same[1:] = inner[order[1:]] & inner[order[:-1]] & (around[order[1:]] == around[order[:-1]]).all(axis=1) if len(order) else False
        leader = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        done = order[same & (owners[leader] < owners[order])]  # wholly copies of the smallest id here
        go = np.setdiff1d(order, done)
        made = list(_packed(hashes[go] % groups, owners[go], at[go], ends[go], around[go]))
        spans = list(_packed(-1 - hashes[done] % groups, owners[done], at[done] - BEFORE, at[done] + LENGTH)) if len(done) else []
        return {"id": [0] * len(made + spans), "group": [g for g, _ in made + spans], "payload": [p for _, p in made + spans]}

    def cover(table: pa.Table) -> pa.Table:
        payloads = table["payload"].to_pylist()
        if table["group"][0].as_py() < 0:
            found = _unpacked(payloads, *[(np.int64, 1)] * 3)
        else:
            found = earlier_copies(*_unpacked(payloads, *[(np.int64, 1)] * 3, (np.uint8, AROUND)))
        return pa.table(dict(zip(("id", "start", "end"), (np.asarray(f, np.int64) for f in found))))

    gathered = map_texts(sharing, "id", "text", gather, [StructField("group", LongType()), StructField("payload", BinaryType())], extra=["_anchors"])
    spans = gathered.groupBy("group").applyInArrow(cover, "id long, start long, end long")
    cuts = checkpointed(spans.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    cut_ids = broadcast_if_small(checkpointed(cuts.select("_id")))
    changed = texts.join(cut_ids, F.col("id") == F.col("_id"), "left_semi").join(cuts, F.col("id") == F.col("_id")).select("id", "text", "_spans")
    same = texts.join(cut_ids, F.col("id") == F.col("_id"), "left_anti").withColumn("_spans", F.lit(None).cast(cuts.schema["_spans"].dataType))

    size = F.octet_length("text").cast("long")
    all_of_it = F.when(size >= LENGTH, F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
    whole = whole.withColumn("_spans", all_of_it.cast(cuts.schema["_spans"].dataType))

    def remove(ids, texts, found):
        kept, removed = [], []
        for text, spans in zip(texts, found):
            runs: list[dict[str, int]] = []
            for start, end in sorted((s["start"], min(s["end"], len(text))) for s in spans or []):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], end)
                else:
                    runs.append({"start": start, "end": end})
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(runs)
        return {"id": ids, "n_bytes": [len(t) for t in texts], "kept": kept, "removed": removed}

    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    fields = [StructField("n_bytes", LongType()), StructField("kept", BinaryType()), StructField("removed", ArrayType(span))]
    result = map_texts(changed.unionByName(same).unionByName(whole), "id", "text", remove, fields, extra=["_spans"])
    return result.withColumn("id", F.when(F.col("id") != NO_ID, F.col("id")).cast(docs.schema[id_col].dataType))

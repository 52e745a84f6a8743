"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have it set,
so similar texts differ in few bits. To find all fingerprints within a distance, each one is
filed under every variant within half that distance: two close fingerprints then share a variant,
the point where they meet in the middle. An odd distance leaves one difference over; it is taken up by
leaving out one of three blocks of bits at a time, as one of the blocks must hold a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from rxrecon.llm.components import connected_components
from rxrecon.llm.frames import checkpointed, map_texts

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 where it has no words.

    Words are split at ASCII white space after lower-casing A-Z; a text of fewer words than a shingle is
    one shingle. Each shingle's XXH64 votes on every bit.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; a null text has fingerprint 0."""

    def rows(ids, texts):
        return {"id": ids, "fingerprint": [fingerprint(t, shingle) for t in texts]}

    return map_texts(docs, id_col, text_col, rows, [StructField("fingerprint", LongType())])


def ball(distance: int) -> list[tuple[int, int]]:
    """(bits kept, bits flipped) of every variant a fingerprint is filed under.

    All flips of up to half the distance; if that is odd, once for each of three blocks left out.
    """
    blocks = [range(0, 22), range(22, 43), range(43, 64)] if distance % 2 else [range(0)]
    variants = []
    for block in blocks:
        kept = [b for b in range(BITS) if b not in block]
        mask = sum(1 << b for b in kept)
        for size in range(distance // 2 + 1):
            variants += [(mask, sum(1 << b for b in flips)) for flips in combinations(kept, size)]
    return variants


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links between fingerprints that share a key; ``keys`` is sorted."""
    bits = prints.view(np.uint64)  # of a negative number, bitwise_count would count the bits of its absolute value
    near = np.flatnonzero(keys[1:] == keys[:-1])
    left, right, step = [], [], 1
    while len(near):
        close = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        left.append(prints[close])
        right.append(prints[close + step])
        step += 1
        near = near[near + step < len(keys)]
        near = near[keys[near] == keys[near + step]]
    if not left:
        return prints[:0], prints[:0]
    names, at = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    a, b = np.split(at, 2)
    root = np.arange(len(names))
    while True:  # each node takes the smallest root among its neighbours, until all agree
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[moved], names[root[moved]]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints within ``distance`` bits of each other.

    ``prints`` has one column of distinct fingerprints. Colliding pairs are verified on all bits.
    Only a spanning set of a variant's links leaves its task, never all pairs.
    """
    masks, flips = (np.array(x, np.uint64) for x in zip(*ball(distance)))

    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in np.array_split(values, len(values) // 2000 + 1):
                keys = (part.view(np.uint64)[:, None] & masks) ^ flips
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(part, len(masks)))], ["variant", "fingerprint"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last variant may go on
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(keys[:whole], prints[:whole], distance)], ["a", "b"])
            keys, prints = keys[whole:], prints[whole:]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(keys, prints, distance)], ["a", "b"])

    filed = prints.mapInArrow(file_under, "variant long, fingerprint long")
    return filed.repartition("variant").sortWithinPartitions("variant").mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (id, fingerprint, component) per row of ``docs``: the component is the smallest id that can be
    reached. Equal texts share a fingerprint and so a group; only distinct fingerprints are compared.
    Null, empty and blank texts have fingerprint 0 and form a group with whatever lies near it.
    Null ids keep their row and never name a group that has another id. An empty table gives no rows.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle))
    firsts = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = connected_components(close_fingerprints(firsts.select("fingerprint"), distance))
    grouped = firsts.join(groups, firsts.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    names = grouped.groupBy("group").agg(F.min("first").alias("component"))
    return prints.join(grouped.join(names, "group").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component"
    )

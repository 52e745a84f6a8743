"""Exact duplicates, found with a Bloom filter so that texts that occur once are never shuffled.

Each text is read once, for the digest of its normalised form. A first pass over the digests marks the places
of a Bloom filter that two or more rows hit. A second pass tests each row against that filter: rows that miss a place
are unique for certain and pass straight through; only the others meet by digest, which also weeds out false alarms.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxrecon.llm.frames import checkpointed, join_totals

# The filter consists of blocks of BLOCK_BITS places; all places of one row lie in one block.
BLOCK_BITS = 1 << 15
PLACES = 2
# About one unique row in 70 is taken for a repeated one at this size.
BITS_PER_ROW = 16
# The filter is sent to every executor, so it stops growing at 128 MB. With over 67 million rows more unique rows are then
# compared by digest, with the same result.
MOST_BLOCKS = 1 << 15


def _normalised(text: F.Column) -> F.Column:
    """``text`` with A to Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)


def _place(i: int) -> F.Column:
    """The row's ``i``-th place within its block, taken from bits of the digest that do not choose the block."""
    return F.shiftright(F.xxhash64("digest", F.lit("place")), 15 * i).bitwiseAND(BLOCK_BITS - 1)


def _is_set(bits: F.Column, place: F.Column) -> F.Column:
    """Whether ``place`` is set in a bitmap as ``bitmap_construct_agg`` makes it."""
    byte = F.conv(F.hex(F.substr(bits, (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, keep_id, group_size, kept, digest) for every row of ``docs``.

    Texts are equal if they differ at most in the case of the letters A to Z; null counts as empty. Of equal texts the
    row with the largest id is ``kept``, and ``keep_id`` is its id. Rows that share that id are all kept, and a
    row without an id only if no equal text has one. ``digest`` is the SHA-256 of the normalised text.
    """
    digest = F.unhex(F.sha2(_normalised(docs[text_col]).cast("binary"), 256))
    hashed = checkpointed(docs.select(docs[id_col].alias("id"), digest.alias("digest")))
    rows = hashed.count()
    blocks = min(MOST_BLOCKS, rows * BITS_PER_ROW // BLOCK_BITS + 1)
    placed = hashed.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)))

    hits = placed.select("block", F.explode(F.array(*map(_place, range(PLACES)))).alias("place")).groupBy("block", "place").count()
    bloom = checkpointed(hits.where("count > 1").groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits")))

    seen_twice = F.lit(True)
    for i in range(PLACES):
        seen_twice = seen_twice & _is_set(F.col("bits"), _place(i))
    tested = placed.join(F.broadcast(bloom), "block", "left").select("id", "digest", F.coalesce(seen_twice, F.lit(False)).alias("maybe"))

    maybe = tested.where("maybe").select("id", "digest")
    groups = maybe.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    compared = join_totals(maybe, checkpointed(groups), "digest", "group_size", rows)
    alone = tested.where("not maybe").select("id", "digest", F.lit(None).alias("keep_id"), F.lit(None).alias("group_size"))
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    both = compared.select("id", "digest", "keep_id", "group_size").unionByName(alone)
    return both.select("id", keep.alias("keep_id"), size.alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"), "digest")

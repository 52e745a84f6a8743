"""Leave out rows that cannot match a set of keys before they are shuffled.

The keys' hashes are set in a bitmap that is sent to every executor. A row whose bit is not set matches no key; a few
others pass by chance, so an exact join may follow on the small rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# 32 MB. With more keys than fit, more rows pass by chance.
MOST_BITS = 1 << 28


def mark_possible(rows: DataFrame, wanted: DataFrame, keys: list[str], name: str = "_possible") -> DataFrame:
    """``rows`` plus the boolean ``name``, which is false only if no row of ``wanted`` has the same ``keys``. Counts ``wanted``."""
    bits = min(max(wanted.count() * BITS_PER_KEY, 1 << 10), MOST_BITS)
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    part, word, bit = F.shiftright(place, 12), F.shiftright(place, 6).bitwiseAND(63).cast("int"), place.bitwiseAND(63).cast("int")
    places = wanted.select(part.alias("_part"), word.alias("_word"), bit.alias("_bit")).repartition("_part")
    words = places.groupBy("_part", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_set"))
    found = words.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_set"))).alias("_by_word"))
    bitmaps = found.select("_part", F.expr("transform(sequence(0, 63), i -> coalesce(_by_word[i], 0L)) AS _words"))
    marked = rows.withColumn("_part", part).join(F.broadcast(bitmaps), "_part", "left")
    return marked.select(*rows.columns, F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False)).alias(name))


def possible_matches(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` may be in ``wanted``: all that are, and a few others. Rows with equal keys stay or go together."""
    return mark_possible(rows, wanted, keys).where("_possible").drop("_possible")

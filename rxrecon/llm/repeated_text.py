"""Removal of text units that an earlier document, or an earlier place, already holds."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from rxrecon.llm.frames import checkpointed, map_texts

# What ends a unit: a line's end, or white space after a sentence's end and a closing quote or bracket if there is one.
ENDS = "[.!?…؟۔।॥።։။។]"
BREAK = re.compile(rf"""\s(?:(?<={ENDS}\s)|(?<={ENDS}["'”’»)\]]\s)|(?<=\n)|\s*\n)\s*""")
# Chinese and Japanese sentence ends, which no white space follows.
WIDE_ENDS = "。！？｡"
WIDE_BREAK = re.compile(rf"{BREAK.pattern}|(?:(?<=[{WIDE_ENDS}])|(?<=[{WIDE_ENDS}][」』”’）]))(?![{WIDE_ENDS}」』”’）])\s*")
# Repeats of fewer words ("Thank you.") arise by chance and stay.
LEAST_WORDS = 5
# About one word of a script that puts no spaces between words: Chinese and Japanese; Thai, Lao, Burmese and Khmer.
UNSPACED = re.compile("[\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]{1,2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}")
LETTERS = bytes(
    i + 32 if 65 <= i <= 90 else i if i > 127 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256)
)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LETTERS).split()


def units(text: str) -> list[tuple[int, int, bytes, int]]:
    """(start, end, words, number of words) of each line or sentence that has words, in characters of ``text``.

    The break after a unit belongs to it, unless the text ends there.
    """
    found, start = [], 0
    breaks = WIDE_BREAK if any(mark in text for mark in WIDE_ENDS) else BREAK
    for end, after in [*((m.start(), m.end()) for m in breaks.finditer(text)), (len(text), len(text))]:
        if end > start:
            part = text[start:end]
            words = _words(part)
            size = len(words) if part.isascii() or not UNSPACED.search(part) else len(_words(UNSPACED.sub(" a ", part)))
            found.append((start, after if after < len(text) else end, b" ".join(words), size))
        start = after
    return [u for u in found if u[3]]


def runs(text: str, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int, bytes]]:
    """(start, start of the last unit, end, digest) of the shortest runs of units that have ``least_words`` words.

    One run begins and one ends at each unit, where the text has enough words; a long unit is a run of its own. Any
    longer passage of whole units is covered by the runs within it, so its copies are found from its runs' copies.
    Runs are compared without case, punctuation and spacing: the digest is of the words alone.
    """
    parts = units(text)
    spans = {}
    for step in (1, -1):
        for i in range(len(parts)):
            j, size = i, parts[i][3]
            while size < least_words and 0 <= j + step < len(parts):
                j += step
                size += parts[j][3]
            if size >= least_words:
                spans[min(i, j), max(i, j)] = None
    return [
        (parts[i][0], parts[j][0], parts[j][1], hashlib.blake2b(b" ".join(p[2] for p in parts[i : j + 1]), digest_size=16).digest())
        for i, j in spans
    ]


def cut(text: str, repeats: set[tuple[int, bytes]], least_words: int) -> tuple[str, list[dict[str, int]]]:
    """``text`` without the runs in ``repeats`` (start, digest), and the spans removed from it."""
    spans: list[dict[str, int]] = []
    kept, at = [], 0
    for start, end in sorted((start, end) for start, _, end, digest in runs(text, least_words) if (start, digest) in repeats):
        if spans and start <= at:
            spans[-1]["end"] = at = max(at, end)
        else:
            kept.append(text[at:start])
            spans.append({"start": start, "end": end})
            at = end
    return "".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Keep each line or sentence, and each run of short ones, only where it occurs first, by document id and then by place.

    Returns per row of ``docs``: ``id``, ``kept`` (the remaining text), ``removed`` (spans of the original text in
    characters, end excluded) and ``row`` (all columns as they came). A null text stays null and
    an empty one empty. Rows that share an id count as one document: a unit that they hold at the same place is kept in
    each. Null ids come first. A run that overlaps its own first place, as in a line repeated many times, stays.
    """

    def digests(ids, texts):
        found = [(i, start, last, d) for i, t in zip(ids, texts) if t for start, last, _, d in runs(t.decode("utf-8", "replace"), least_words)]
        return dict(zip(("id", "start", "last", "digest"), zip(*found) if found else ([], [], [], [])))

    fields = [StructField("start", IntegerType()), StructField("last", IntegerType()), StructField("digest", BinaryType())]
    places = map_texts(docs, id_col, text_col, digests, fields)
    place = F.struct("id", "start", "last")
    # Stored, as Spark splits a very common digest among tasks only where both sides of the join are plain shuffles.
    first = checkpointed(places.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("not first <=> final"))
    later = places.join(first.drop("final"), "digest").where("not (id <=> first.id and start <= first.last)")
    cuts = later.groupBy("id").agg(F.collect_list(F.struct("start", "digest")).alias("repeats"))
    joined = docs.join(
        cuts.select(F.col("id").alias("_cut_id"), F.col("repeats").alias("_repeats")), docs[id_col].eqNullSafe(F.col("_cut_id")), "left"
    ).drop("_cut_id")

    def shorten(ids, texts, repeats):
        made = [
            (None if t is None else t.decode("utf-8", "replace"), []) if not t or not r
            else cut(t.decode("utf-8", "replace"), {(x["start"], bytes(x["digest"])) for x in r}, least_words)
            for t, r in zip(texts, repeats)
        ]
        return {"id": ids, "kept": [m[0] for m in made], "removed": [m[1] for m in made]}

    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    fields = [StructField("kept", StringType()), StructField("removed", ArrayType(span))]
    return map_texts(joined, id_col, text_col, shorten, fields, extra=["_repeats"], carry=True)

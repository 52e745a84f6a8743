"""Benchmark passages in training documents, found through a positional inverted index.

The index keeps, for a term and a document, the positions at which the term occurs. A phrase is looked up by its
rarest terms: their position lists are shifted by the terms' places in the phrase and intersected, and
only documents that survive are compared word by word. Everything is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxrecon.llm.frames import broadcast_if_small, checkpointed

# What separates words in lower-cased text, and in text as written.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS_AS_WRITTEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13


def _split(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, with an empty one first or last if it starts or ends between words."""
    return F.split(F.translate(_text(text), string.ascii_uppercase, string.ascii_lowercase), BETWEEN_WORDS)


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for a null text."""
    return F.array_remove(_split(text), "")


def _term_counts(docs: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """(term, n): how often each of ``terms`` is written in lower case, which tells rare terms from common ones."""
    every = docs.select(F.explode(F.split(_text(docs[text_col]), BETWEEN_WORDS_AS_WRITTEN)).alias("term"))
    return every.join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def positional_index(docs: DataFrame, id_col: str, text_col: str, terms: DataFrame) -> DataFrame:
    """Postings (term, id, positions) of ``terms``, a table of distinct terms."""
    every = docs.select(docs[id_col].alias("id"), F.posexplode(_split(docs[text_col])).alias("position", "term"))
    return every.join(terms, "term").groupBy("term", "id").agg(F.collect_list("position").alias("positions"))


def _rarest_terms(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(phrase, first, first_at, second, gap): each phrase's two rarest terms in the corpus and their places.

    ``gap`` is how many words the second comes after the first. A phrase of one word has it twice.
    """
    places = phrases.select("phrase", F.posexplode("phrase").alias("at", "term")).join(counts, "term", "left")
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")))
    return places.groupBy("phrase").agg(ranked.alias("t")).select(
        "phrase",
        F.col("t")[0]["term"].alias("first"),
        F.col("t")[0]["at"].alias("first_at"),
        F.element_at("t", F.least(F.size("t"), F.lit(2)))["term"].alias("second"),
        (F.element_at("t", F.least(F.size("t"), F.lit(2)))["at"] - F.col("t")[0]["at"]).alias("gap"),
    )


def phrase_matches(docs: DataFrame, phrases: DataFrame, id_col: str = "doc_id", text_col: str = "text", slop: int = 0) -> DataFrame:
    """Where the documents hold the phrases: exactly, or nearly if ``slop`` is above 0.

    ``phrases`` has one column ``phrase`` of distinct word arrays. With a slop, each word may stand up to so many
    words before or after its place, counted from the phrase's rarest word. Returns (id, n_words, matches) per row
    of ``docs``; ``matches`` holds (start, phrase); starts count from 0, or from 1 in a text that begins between words.
    """
    phrases = checkpointed(phrases.where(F.size("phrase") > 0))
    terms = broadcast_if_small(checkpointed(phrases.select(F.explode("phrase").alias("term")).distinct()))
    leads = checkpointed(_rarest_terms(phrases, _term_counts(docs, text_col, terms)))
    lead_terms = checkpointed(leads.select(F.explode(F.array("first", "second")).alias("term")).distinct())
    index = checkpointed(positional_index(docs, id_col, text_col, broadcast_if_small(lead_terms)))

    pairs = leads.select("first", "second", "gap").distinct()
    firsts = index.select(F.col("term").alias("first"), "id", F.col("positions").alias("here"))
    seconds = index.select(F.col("term").alias("other_term"), F.col("id").alias("other_id"), F.col("positions").alias("there"))
    shifted = F.flatten(
        F.transform(F.sequence(F.lit(-slop), F.lit(slop)), lambda d: F.transform("there", lambda p: p - F.col("gap") + d))
    )
    met = (
        firsts.join(broadcast_if_small(pairs), "first")
        .join(seconds, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("second") == F.col("other_term")))
        .select("first", "second", "gap", "id", F.explode(F.array_intersect("here", shifted)).alias("position"))
    )
    starts = met.join(leads, ["first", "second", "gap"]).select("id", F.struct((F.col("position") - F.col("first_at")).alias("start"), "phrase").alias("match"))
    candidates = checkpointed(starts.groupBy(F.col("id").alias("_id")).agg(F.collect_set("match").alias("_candidates")))

    def holds(words: Column, match: Column) -> Column:
        if slop == 0:
            return (match.start >= 0) & (F.slice(words, F.greatest(match.start, F.lit(0)) + 1, F.size(match.phrase)) == match.phrase)
        near = F.sequence(F.lit(-slop), F.lit(slop))
        return F.forall(
            F.sequence(F.lit(0), F.size(match.phrase) - 1),
            lambda i: F.exists(near, lambda d: F.get(words, match.start + i + d) == F.get(match.phrase, i)),
        )

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    found = texts.join(broadcast_if_small(candidates), F.col("id").eqNullSafe(F.col("_id")), "left")
    # The outer transform splits a text once for all its candidates.
    held = F.transform(F.array(_split(F.col("text"))), lambda words: F.filter("_candidates", lambda match: holds(words, match)))[0]
    none = F.array().cast(candidates.schema["_candidates"].dataType)
    return found.select(
        "id",
        F.size(F.array_remove(F.split(_text(F.col("text")), BETWEEN_WORDS_AS_WRITTEN), "")).cast("long").alias("n_words"),
        F.when(F.col("_candidates").isNull(), none).otherwise(held).alias("matches"),
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """How much of each document comes from the benchmark ``items``.

    Every ``window`` consecutive words of an item are looked up; a shorter item is looked up whole. Returns
    per row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (the ids, as sorted
    text, of the items with occurring windows). Null and empty texts have no words, so they match nothing.
    Rows that share an id share their items; items without an id are looked up but not listed.
    """
    texts = items.select(items[item_id_col].cast("string").alias("item"), words(items[item_text_col]).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = checkpointed(texts.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("phrase")).distinct())
    found = checkpointed(phrase_matches(docs, windows.select("phrase").distinct(), id_col, text_col))
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m.start, m.start + F.size(m.phrase) - 1)))
    held = found.select("id", F.explode("matches.phrase").alias("phrase")).distinct().join(windows, "phrase")
    listed = held.groupBy(F.col("id").alias("_id")).agg(F.sort_array(F.collect_set("item")).alias("items"))
    return found.join(listed, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        "id",
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated() -> Column:
    """Whether a row of ``benchmark_overlap`` has at least a twentieth of its words from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

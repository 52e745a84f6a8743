"""Quality rules: an isolation forest over each document's rule statistics.

Rules such as "too many symbols" or "too much repetition" each need a limit. Instead, a forest
of random splits measures how odd a document's statistics are together: odd rows are cut off from the
rest after few splits. How odd is too odd is read from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rxrecon.llm.frames import checkpointed, map_texts

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stops", "n_digits", "n_distinct"]

# Limits of the base rules, which reject a document whatever the forest says.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

TREES = 100
TREE_ROWS = 256
# Thresholds are chosen from this many equal steps of the score.
STEPS = 1000


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The values of STATISTICS for one text; all 0 for a null or blank one.

    Words are runs of anything but ASCII white space. ``word_chars`` counts code points in words,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows that occur twice or more in the text, the first ones included.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    bare = text.translate(None, SPACE)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        end = 0  # words before this one have been counted
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words),
        len(bare.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(text) - len(text.translate(None, b".!?")),
        len(text) - len(text.translate(None, b"0123456789")),
        len(set(words)),
    )


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, *STATISTICS) of every row of ``docs``, over its whole text."""

    def rows(ids, texts):
        columns = zip(*map(text_statistics, texts)) if texts else [[] for _ in STATISTICS]
        return {"id": ids, **dict(zip(STATISTICS, columns))}

    return map_texts(docs, id_col, text_col, rows, [StructField(name, LongType()) for name in STATISTICS])


def features(statistics: np.ndarray) -> np.ndarray:
    """Rates from rows of STATISTICS, so that a long document is not odd for being long."""
    n, chars, symbols, dup_lines, repeats, lines, stops, digits, distinct = statistics.T.astype(float)
    words = np.maximum(n, 1)
    return np.column_stack([
        chars / words,
        np.log1p(100 * symbols / words),
        dup_lines / np.maximum(lines, 1),
        repeats / words,
        stops / words,
        digits / np.maximum(chars, 1),
        np.log(np.maximum(distinct, 1)) / np.log(words + 1),
    ])


@dataclass
class IsolationForest:
    """Random trees as arrays [tree, node]: children of node i are 2i+1 and 2i+2; ``feature`` -1 is a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    usual: float

    @classmethod
    def fit(cls, samples: list[np.ndarray], seed: int = 0) -> IsolationForest:
        """Grow one tree on each sample of rows; a node splits a random feature at a random value in its range."""
        random = np.random.default_rng(seed)
        most = max(map(len, samples))
        levels = max(1, math.ceil(math.log2(max(2, most))))
        size, trees = 2 ** (levels + 1) - 1, len(samples)
        feature, cut, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for tree, own in enumerate(samples):
            todo = [(0, 0, own)]
            while todo:
                node, level, here = todo.pop()
                spread = np.flatnonzero(np.ptp(here, axis=0) > 0) if len(here) > 1 else []
                if level == levels or not len(spread):
                    depth[tree, node] = level + expected_depth(len(here))
                    continue
                chosen = random.choice(spread)
                value = random.uniform(here[:, chosen].min(), here[:, chosen].max())
                feature[tree, node], cut[tree, node] = chosen, value
                left = here[:, chosen] <= value
                todo += [(2 * node + 1, level + 1, here[left]), (2 * node + 2, level + 1, here[~left])]
        return cls(feature, cut, depth, float(np.mean([expected_depth(len(own)) for own in samples])))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How odd each row is, from 0 to 1: 2 to the minus (its mean path length over the usual one)."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[every, feature[node]] > cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9))


def expected_depth(rows: int) -> float:
    """Mean path length of an unsuccessful search among so many rows."""
    return 0.0 if rows < 2 else 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else 1.0


def draw_samples(statistics: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> list[np.ndarray]:
    """For each tree, about ``tree_rows`` rows of STATISTICS drawn from all of ``statistics``, so that reruns agree.

    A hash gives every row a place on a circle, and each tree takes the rows on an arc of its own. The arcs overlap only if there
    are fewer than ``trees * tree_rows`` rows, so about so many rows reach the driver at most, however large the table is.
    Rows that are equal in id and statistics share a place; they arrive as one row and a count, and a tree takes at most ``tree_rows`` of them.
    """
    arc = tree_rows / max(statistics.count(), 1)
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("id").cast("string"), *STATISTICS), F.lit(1 << 40)) / float(1 << 40)
    placed = statistics.select(place.alias("place"), *STATISTICS).where(F.pmod(F.col("place") * trees, F.lit(1.0)) < arc * trees)
    drawn = np.array(placed.groupBy("place", *STATISTICS).count().orderBy("place", *STATISTICS).collect(), float).reshape(-1, len(STATISTICS) + 2)
    samples = []
    for tree in range(trees):
        own = drawn[(drawn[:, 0] - tree / trees) % 1 < arc]
        samples.append(np.repeat(own[:, 1:-1], np.minimum(own[:, -1], tree_rows).astype(int), axis=0))
    return samples


def fit_forest(statistics: DataFrame, seed: int = 0) -> IsolationForest:
    """A forest of TREES trees, each grown on rows drawn from all of ``statistics``."""
    return IsolationForest.fit([features(rows) for rows in draw_samples(statistics, seed=seed)], seed=seed)


def with_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """``statistics`` with each row's ``score``."""

    def run(batches):
        for batch in batches:
            values = np.column_stack([batch.column(name).to_numpy() for name in STATISTICS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.scores(features(values)))], [*batch.schema.names, "score"])

    return statistics.mapInArrow(run, StructType([*statistics.schema, StructField("score", DoubleType())]))


def choose_threshold(scored: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> float:
    """The score from which on a row counts as odd: where most good rows stay and most bad ones go.

    ``labels`` marks good rows with 1 and bad ones with 0. The shares of both kinds on either side of
    every step are compared over all labelled rows. With only one kind of label, nothing is odd.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].alias("good")).where("good in (0, 1)")
    step = F.floor(F.col("score") * STEPS).cast("int")
    counts = np.zeros((2, STEPS + 2))
    for good, at, n in scored.join(known, "id").groupBy("good", step).count().collect():
        counts[int(good), at] = n
    if not counts.sum(axis=1).all():
        return math.inf
    below = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    gain = np.concatenate([[0], (below[1] - below[0])[:-1]])  # at step i: good rows kept less bad rows kept
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best[-1]) / STEPS


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Decide for every row of ``docs`` whether its text is worth keeping.

    Returns id, STATISTICS, ``base_failed`` (fewer than LEAST_WORDS words, or more than MOST_REPEATED of
    them in repeated windows), ``score`` and ``kept``. The threshold is calibrated on the labelled rows
    that pass the base rules. Rows are judged one by one: repeated ids stay, null texts count as
    empty and so fail, a null id has no label, and an empty table gives no rows.
    """
    statistics = checkpointed(rule_statistics(docs, id_col, text_col))
    scored = with_scores(statistics, fit_forest(statistics)).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    )
    threshold = choose_threshold(scored.where("not base_failed"), labels, label_id_col, label_col)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") < F.lit(threshold)))

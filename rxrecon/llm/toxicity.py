"""Toxicity scores from class-conditional Kneser-Ney models of words, pairs of words, and spelling.

One model is trained on toxic documents and one on ordinary ones. Both count after how many different words an expression
stands, not how often: an insult follows many words, while the words of one text and its copies always follow the same. So
neither copies nor chance make an expression toxic. A word that neither model knows is judged by its spelling: there, both
predict each byte of a word from the bytes before it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField

from rxrecon.llm.frames import checkpointed, map_texts

ORDER = 4
DISCOUNT = 0.75
# At most this many labelled documents of each class train the models; a hash picks them.
SAMPLE_ROWS = 3000
# An unseen word's spelling tells less than a known word: its difference is multiplied by UNSEEN, and is within LIMIT.
UNSEEN, LIMIT = 0.1, 3.0
# Makes one number of two words' hashes.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Scores of this many words are remembered per task.
REMEMBERED = 100_000
# Letters A-Z become a-z; ASCII characters other than letters and digits become spaces.
LETTERS = bytes(
    i + 32 if 65 <= i <= 90 else i if i > 127 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def grams_of(word: bytes) -> list[bytes]:
    """The ORDER-byte windows of a word that a space precedes and follows; padded at its start."""
    marked = b" " * (ORDER - 1) + word + b" "
    return [marked[i : i + ORDER] for i in range(len(marked) - ORDER + 1)]


@dataclass
class ClassModels:
    """Log-likelihood differences, toxic less ordinary, of byte windows seen in training."""

    seen: dict[bytes, float]
    context: dict[bytes, float]
    _words: dict[bytes, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: dict[int, Counter]) -> ClassModels:
        """``counts[1]`` and ``counts[0]`` count the windows of toxic and of ordinary texts.

        With discount D, c(h) and t(h) the count and the types after context h, and the shared model p' on the
        context without its first byte, a class gives p(x|h) = (max(c(hx)-D, 0) + D t(h) p'(x)) / c(h).
        """
        types = set(counts[0]) | set(counts[1])
        shared, after = Counter(g[1:] for g in types), Counter(g[1:-1] for g in types)
        total = {k: Counter() for k in (0, 1)}
        kinds = {k: Counter() for k in (0, 1)}
        for k in (0, 1):
            for gram, n in counts[k].items():
                total[k][gram[:-1]] += n
                kinds[k][gram[:-1]] += 1

        def left(k: int, h: bytes) -> float:
            return DISCOUNT * kinds[k][h] / total[k][h] if total[k][h] else 1.0

        def chance(k: int, gram: bytes) -> float:
            backoff = 0.95 * shared[gram[1:]] / after[gram[1:-1]] + 0.05 / 256
            own = max(counts[k][gram] - DISCOUNT, 0) / total[k][gram[:-1]] if total[k][gram[:-1]] else 0.0
            return own + left(k, gram[:-1]) * backoff

        seen = {g: float(np.log(chance(1, g) / chance(0, g))) for g in types}
        return cls(seen, {h: float(np.log(left(1, h) / left(0, h))) for h in {g[:-1] for g in types}})

    def word(self, word: bytes) -> float:
        if len(self._words) > REMEMBERED:
            self._words.clear()
        value = sum(self.seen.get(g, self.context.get(g[:-1], 0.0)) for g in grams_of(word))
        self._words[word] = value
        return value


def expressions_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of a text and of its pairs of adjoining words."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return single, single[:-1] * FACTOR + single[1:]


def contexts_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The different rows (expression, word before it) of a text's words and of its pairs; 0 stands before the first."""
    single, pairs = expressions_of(words)
    before = np.concatenate([np.zeros(1, np.uint64), single])
    return tuple(np.unique(np.column_stack([e, before[: len(e)]]), axis=0) for e in (single, pairs))


@dataclass
class ExpressionModels:
    """Log-likelihood differences, toxic less ordinary, of words and pairs of words by their sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray
    spelling: ClassModels

    @classmethod
    def fit(cls, hashes: np.ndarray, contexts: np.ndarray, total: np.ndarray, spelling: ClassModels) -> ExpressionModels:
        """``contexts[k]`` counts the different words before each expression in class k; one with a single context is left to the spelling.

        ``total[k]`` is the sum of these counts over all expressions of its length. With c(x) and c for both, a class gives
        p(x) = (c(x) + share) / c, where one context that nobody saw is shared between the classes in proportion to c.
        So the difference is 0 without evidence and grows with it.
        """
        share = (total + 1) / (total.sum(axis=0) + 2)
        ordinary, toxic = np.log1p(contexts / share)
        known = contexts.sum(axis=0) > 1
        order = np.argsort(hashes[known])
        return cls(hashes[known][order], (toxic - ordinary)[known][order], spelling)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Their differences; NaN for unseen expressions."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], np.nan)

    def differences(self, text: bytes | None) -> tuple[float, float, float]:
        """The mean per word over the whole text, its most toxic word's and its most toxic pair's; all 0 without words."""
        words, known = words_of(text), self.spelling._words
        if not words:
            return 0.0, 0.0, 0.0
        single, pairs = map(self._find, expressions_of(words))
        for i in np.flatnonzero(np.isnan(single)).tolist():
            word = words[i]
            single[i] = min(max(UNSEEN * (known[word] if word in known else self.spelling.word(word)), -LIMIT), LIMIT)
        return float(single.mean()), float(single.max()), float(np.nan_to_num(pairs).max(initial=0.0))


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_id_col: str, label_col: str) -> tuple[DataFrame, dict]:
    """Up to SAMPLE_ROWS documents of each class as (text, toxic, fold), and how many there are of each."""
    known = labels.select(labels[label_id_col].alias("id"), labels[label_col].alias("toxic")).where("toxic in (0, 1) and id is not null")
    counts = {int(r.toxic): r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64(F.col("id").cast("string"))
    picked = [known.where(F.col("toxic") == k).orderBy(order, "id").limit(SAMPLE_ROWS) for k in (0, 1)]
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col("id").cast("string")), F.lit(2)).cast("int")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id").select("text", F.col("toxic").cast("int").alias("toxic"), fold.alias("fold"))
    return checkpointed(sample), counts


def _gram_counts(sample: DataFrame) -> dict[tuple[int, int], Counter]:
    """How often each byte window occurs, by (fold, class)."""

    def rows(keys, texts):
        found: dict[int, Counter] = {}
        for key, text in zip(keys, texts):
            words = Counter(words_of(text))
            into = found.setdefault(key, Counter())
            for word, n in words.items():
                for gram in grams_of(word):
                    into[int.from_bytes(gram)] += n
        flat = [(key, gram, n) for key, grams in found.items() for gram, n in grams.items()]
        return dict(zip(("id", "gram", "n"), zip(*flat))) if flat else {"id": [], "gram": [], "n": []}

    keyed = sample.select((2 * F.col("fold") + F.col("toxic")).alias("key"), "text")
    made = map_texts(keyed, "key", "text", rows, [StructField("gram", LongType()), StructField("n", LongType())])
    counts = {(fold, toxic): Counter() for fold in (0, 1) for toxic in (0, 1)}
    for key, gram, n in made.groupBy("id", "gram").agg(F.sum("n")).collect():
        counts[key // 2, key % 2][gram.to_bytes(ORDER)] = n
    return counts


def _expression_counts(sample: DataFrame) -> Callable[[str, ClassModels], ExpressionModels]:
    """A function that fits models to the documents of fold "0", "1" or "both". Expressions with one context never leave the cluster."""

    def rows(keys, texts):
        found = [[c.view(np.int64) for c in contexts_of(words_of(t))] for t in texts]
        sizes = np.array([[len(c) for c in f] for f in found], int).reshape(-1, 2)
        flat = np.concatenate([np.empty((0, 2), np.int64), *(c for f in found for c in f)])
        return {
            "id": np.repeat(np.array(keys, np.int32), sizes.sum(axis=1)),
            "pair": np.repeat(np.tile([False, True], len(texts)), sizes.ravel()),
            "expression": flat[:, 0],
            "before": flat[:, 1],
        }

    keyed = sample.select((2 * F.col("fold") + F.col("toxic")).alias("key"), "text")
    fields = [StructField("pair", BooleanType()), StructField("expression", LongType()), StructField("before", LongType())]
    made = map_texts(keyed, "key", "text", rows, fields).repartition("pair", "expression")
    # In which folds and classes each context stands; the key is 2 * fold + class.
    contexts = made.groupBy("pair", "expression", "before").agg(*(F.expr(f"bool_or(id = {i})").alias(f"in{i}") for i in range(4)))
    cells = {"0": ("in0", "in1"), "1": ("in2", "in3"), "both": ("in0 or in2", "in1 or in3")}
    names = [f"{folds}_{k}" for folds in cells for k in (0, 1)]
    counted = [F.expr(f"count_if({where})").alias(f"{folds}_{k}") for folds, both in cells.items() for k, where in enumerate(both)]
    counts = checkpointed(contexts.groupBy("pair", "expression").agg(*counted))
    totals = {r.pair: r for r in counts.groupBy("pair").agg(*(F.sum(n).alias(n) for n in names)).collect()}
    kept = counts.where("both_0 + both_1 > 1").toArrow()
    pair, hashes = kept["pair"].to_numpy(), kept["expression"].to_numpy().view(np.uint64)

    def fit(folds: str, spelling: ClassModels) -> ExpressionModels:
        columns = [f"{folds}_{k}" for k in (0, 1)]
        total = np.array([np.where(pair, *(totals[p][c] if p in totals else 0 for p in (True, False))) for c in columns])
        return ExpressionModels.fit(hashes, np.array([kept[c].to_numpy() for c in columns]), total, spelling)

    return fit


def logistic(rows: np.ndarray, positive: np.ndarray, weights: np.ndarray, steps: int = 50) -> np.ndarray:
    """Coefficients (first the intercept) of a lightly regularised logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(rows)), rows])
    beta, prior = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (positive - p)) - prior @ beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + prior
        step = np.linalg.solve(curve + 1e-9 * np.eye(len(beta)), slope)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def _differences(docs: DataFrame, id_col: str, text_col: str, models: ExpressionModels) -> DataFrame:
    def rows(ids, texts):
        values = [models.differences(t) for t in texts]
        return {"id": ids, "mean": [v[0] for v in values], "word": [v[1] for v in values], "pair": [v[2] for v in values]}

    return map_texts(docs, id_col, text_col, rows, [StructField(name, DoubleType()) for name in ("mean", "word", "pair")])


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_id_col: str = "doc_id",
    label_col: str = "toxic",
    carry: bool = False,
) -> DataFrame:
    """Return (id, score, predicted) for every row of ``docs``; ``predicted`` is 1 from a score of 0.5 on.

    With ``carry``, all columns of ``docs`` stay with it as the struct ``row``.

    A document's toxic and ordinary log-likelihoods are compared per word: their mean difference, so that
    length does not count, and those of its most toxic word and pair of words, so that one insult in a long text does.
    A logistic curve turns them into a score. It is fitted to differences under models trained on the other half of
    the sample. ``labels`` gives 1 (toxic) or 0 by id; other values, null ids and ids without a document are
    ignored. If one class has no labels, every score is that class's absence: 0 without toxic
    labels, 1 without ordinary ones, 0 without any. Rows are scored one by one, also repeated and null ids;
    a null text is scored as an empty one.
    """
    sample, population = _labelled(docs, labels, id_col, text_col, label_id_col, label_col)
    drawn = {int(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(drawn) < 2:
        score = float(1 in drawn)
        row = [F.struct(*(docs[c] for c in docs.columns)).alias("row")] if carry else []
        return docs.select(docs[id_col].alias("id"), F.lit(score).alias("score"), F.lit(int(score)).alias("predicted"), *row)
    counts, fit = _gram_counts(sample), _expression_counts(sample)
    halves = []
    for fold in (0, 1):
        other = fit(str(1 - fold), ClassModels.fit({k: counts[1 - fold, k] for k in (0, 1)}))
        keyed = sample.where(F.col("fold") == fold).select("toxic", "text")
        halves += _differences(keyed, "toxic", "text", other).collect()
    known = np.array(halves, float)
    weights = np.array([population[int(k)] / drawn[int(k)] for k in known[:, 0]])
    beta = logistic(known[:, 1:], known[:, 0], weights / weights.mean())
    models = fit("both", ClassModels.fit({k: counts[0, k] + counts[1, k] for k in (0, 1)}))

    def rows(ids, texts):
        values = np.array([models.differences(t) for t in texts]).reshape(-1, 3)
        score = 1 / (1 + np.exp(-np.clip(beta[0] + values @ beta[1:], -700, 700)))
        return {"id": ids, "score": score, "predicted": (score >= 0.5).astype(np.int32)}

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return map_texts(docs, id_col, text_col, rows, fields, carry=carry)

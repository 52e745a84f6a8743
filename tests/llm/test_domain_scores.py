"""The cross-entropy difference against the same models stated word by word, on small made-up rows."""

import math
from collections import Counter

import pytest

from rxrecon.llm import domain_scores
from rxrecon.llm.domain_scores import PRIOR, cross_entropy_difference

DOCS = "doc_id long, text string, id string"
# Made-up texts.
TEXTS = ["the cat sat on the mat", "The dog sat. The dog ran", "stock prices fell on monday", "", None, "the the the", " ?! ", "stock of the cat"]


def chance(texts, vocabulary, before, word):
    """The chance of a word after another (None: at a text's start), counted over ``texts``."""
    words, pairs = Counter(), Counter()
    for text in texts:
        words.update(text)
        pairs.update(zip(text, text[1:]))
    alone = (words[word] + 1) / (words.total() + len(vocabulary))
    return alone if before is None else (pairs[before, word] + PRIOR * alone) / (words[before] + PRIOR)


@pytest.mark.parametrize("size", [1, domain_scores.CHUNK_BYTES])
def test_losses_equal_those_worked_out_word_by_word(spark, monkeypatch, size):
    monkeypatch.setattr(domain_scores, "CHUNK_BYTES", size)
    monkeypatch.setattr(domain_scores, "GROUP_BYTES", min(10 * size, domain_scores.GROUP_BYTES))
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None), (0, "a cat", None)]
    good = spark.createDataFrame([(0,), (1,), (1,), (None,), (99,)], "doc_id long")
    found = cross_entropy_difference(spark.createDataFrame(rows, DOCS).repartition(3), good).collect()
    split = ["".join(c if c.isalnum() else " " for c in (t or "").lower()).split() for _, t, _ in rows]
    vocabulary = {w for t in split for w in t}
    expected = []
    for at, ((i, _, _), words) in enumerate(zip(rows, split)):
        others = [(rows[j][0], t) for j, t in enumerate(split) if j != at]
        losses = [
            sum(-math.log(chance(texts, vocabulary, b, w)) for b, w in zip([None, *words], words)) / max(len(words), 1)
            for texts in ([t for j, t in others if j in (0, 1)], [t for _, t in others])
        ]
        expected.append((-1 if i is None else i, len(words), *losses))
    got = [(-1 if r.id is None else r.id, r.n_tokens, r.target_loss, r.background_loss) for r in found]
    assert all(g == pytest.approx(e) for g, e in zip(sorted(got), sorted(expected), strict=True))
    assert all(r.difference == pytest.approx(r.target_loss - r.background_loss) for r in found)


def test_no_rows_and_no_wanted_documents(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert cross_entropy_difference(spark.createDataFrame([], DOCS), none).count() == 0
    docs = spark.createDataFrame([(1, "a b c", ""), (2, "a a", "")], DOCS)
    assert len({round(r.target_loss, 9) for r in cross_entropy_difference(docs, none).collect()}) == 1

"""Rule statistics against a plain count, the forest's samples and verdicts, and held-out accuracy of toxicity scores."""

import random

import numpy as np
import pytest

from rxrecon.llm.quality_rules import STATISTICS, draw_samples, quality_verdicts, rule_statistics
from rxrecon.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, score string, id string"
WORDS = "the a river house walks slowly under bright old trees while people talk about bread and music near water".split()
# Made-up insults that stand for toxic wording.
INSULTS = ["blockhead", "nitwit", "dimwit"]


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def counted(text):
    """The statistics of one text, counted word by word."""
    text = text or ""
    lines, words = [], []
    for line in text.split("\n"):
        found = [w for w in "".join(" " if c in " \t\r\x0b\x0c" else c for c in line).split(" ") if w]
        words += found
        lines += [line] if found else []
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
    }


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a b c a b c a b", "é ü ü\nx\n\nx\n y", "a a a a a"]
    texts += ["".join(rng.choices("ab#|é　 \n\t", k=rng.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS).repartition(3)
    found = {r.id: r.asDict() for r in rule_statistics(docs).collect()}
    for i, text in enumerate(texts):
        assert {name: found[i][name] for name in counted(text)} == counted(text), repr(text)


def test_every_tree_draws_from_all_rows(spark):
    many = spark.range(40_000).selectExpr("id", *(f"id AS {name}" for name in STATISTICS))
    samples = draw_samples(many, trees=20, tree_rows=100)
    drawn = np.concatenate([rows[:, 0] for rows in samples])
    assert len(drawn) == len(set(drawn)) and 1600 < len(drawn) < 2400
    assert all(50 < len(rows) < 160 and 14_000 < rows[:, 0].mean() < 26_000 for rows in samples)
    few = draw_samples(many.limit(30), trees=20, tree_rows=100)
    assert all(len(rows) == 30 for rows in few)
    same = spark.range(50_000).selectExpr("CAST(null AS long) AS id", *(f"1L AS {name}" for name in STATISTICS))
    assert {len(rows) for rows in draw_samples(same, trees=20, tree_rows=100)} <= {0, 100}


def test_odd_documents_are_rejected(spark):
    rng = random.Random(5)
    good = [" ".join(sentence(rng, rng.randrange(6, 14)) for _ in range(12)) for _ in range(300)]
    bad = [" ".join(w + rng.choice(["###", "$$$", "|"]) for w in rng.choices(WORDS, k=120)) for _ in range(30)]
    rows = [(i, t, "", "") for i, t in enumerate(good + bad)] + [(None, good[0], "", ""), (None, None, "", ""), (900, "", "", "")]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 330, 2)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, DOCS)
    found = quality_verdicts(docs, labels).collect()
    assert len(found) == len(rows)
    unseen = {r.id: r.kept for r in found if r.id is not None and r.id % 2}
    assert np.mean([unseen[i] for i in range(1, 300, 2)]) > 0.9
    assert not any(unseen[i] for i in range(301, 330, 2))
    assert not any(r.kept for r in found if r.n_words == 0)
    assert quality_verdicts(docs.limit(0), labels).count() == 0


def test_toxic_documents_not_seen_in_training_are_found(spark):
    rng = random.Random(7)
    rows, toxic = [], {}
    for i in range(400):
        words = " ".join(sentence(rng, 10) for _ in range(8)).split()
        toxic[i] = int(i % 4 == 0)
        for _ in range(3 * toxic[i]):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "clash", "clash"))
    rows += [(None, None, "", ""), (1000, "", "", ""), (1000, "", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 5] + [(None, 1), (5000, 0), (3, None)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held_out = [(toxic[r.id], r.predicted) for r in found if r.id in toxic and r.id % 5 == 0]
    assert np.mean([t == p for t, p in held_out]) > 0.95
    assert not any(r.predicted for r in found if r.id in (None, 1000))
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_words_of_copied_documents_are_not_mistaken_for_insults(spark):
    """Every labelled text has five copies, so the rare words of a toxic one are in toxic documents only, as insults are."""
    rng = random.Random(11)
    rows, toxic = [], {}
    for text in range(300):
        # Made-up words that hardly any other text has.
        words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(60)]
        for copy in range(5 if text < 200 else 1):
            key = 10 * text + copy
            toxic[key] = int(text % 4 == 0)
            made = list(words)
            for _ in range(2 * toxic[key]):
                made.insert(rng.randrange(len(made)), rng.choice(INSULTS))
            rows.append((key, " ".join(made), "", ""))
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i < 2000], "doc_id long, toxic int")
    found = [r for r in toxicity_scores(spark.createDataFrame(rows, DOCS), labels).collect() if r.id >= 2000]
    assert min(r.score for r in found if toxic[r.id]) > max(r.score for r in found if not toxic[r.id])
    assert all(r.predicted == toxic[r.id] for r in found)


def test_an_expression_of_ordinary_words_is_toxic_only_in_its_order(spark):
    rng = random.Random(9)
    rows, toxic = [], {}
    for i in range(600):
        words = rng.choices(WORDS, k=60)
        toxic[i] = int(i % 3 == 0)
        # Two harmless words stand for an insult in one order; the other order is ordinary.
        expression = ["rotten", "egg"] if toxic[i] else ["egg", "rotten"]
        words[20:20] = expression
        rows.append((i, " ".join(words), "", ""))
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 5], "doc_id long, toxic int")
    found = toxicity_scores(spark.createDataFrame(rows, DOCS), labels).collect()
    assert np.mean([toxic[r.id] == r.predicted for r in found if r.id % 5 == 0]) > 0.95


@pytest.mark.parametrize(("label", "score"), [(0, 0.0), (1, 1.0)])
def test_one_class_alone_gives_constant_scores(spark, label, score):
    docs = spark.createDataFrame([(1, "some text", "", ""), (2, None, "", "")], DOCS)
    labels = spark.createDataFrame([(1, label)], "doc_id long, toxic int")
    assert {r.score for r in toxicity_scores(docs, labels).collect()} == {score}

"""Exact duplicates, vector codes and tokenizer alignment against brute force, on small made-up rows that include odd ones."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxrecon.llm import exact_copies, frames, queries
from rxrecon.llm.exact_copies import exact_duplicates
from rxrecon.llm.token_alignment import Pieces, align_tokenizers, pack, unpack
from rxrecon.llm.token_ids import Codec, encode_documents
from rxrecon.llm.vector_codes import compress_vectors
from tests.conftest import assert_same_rows

DOCS = "doc_id long, text string, id string, digest int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which one holds a third of all rows, with null ids, repeated rows, null, empty and long texts."""
    random = np.random.default_rng(11)
    texts = [f"Text number {i} É" for i in random.integers(0, 150, 200)] + ["The Same everywhere"] * 60 + ["the same EVERYWHERE"] * 60
    texts += [None, "", "É", "é", " ", "x y " * 20000, "X y " * 20000, "only without id", "only without id"]
    made = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return [*made[:-2], (None, *made[-2][1:]), (None, *made[-1][1:]), (None, *made[0][1:]), made[5], made[5]]


@pytest.mark.parametrize("heavy_keys", [10_000, 5])
def test_exact_duplicates_equal_brute_force(spark, rows, monkeypatch, heavy_keys):
    monkeypatch.setattr(frames, "HEAVY_KEYS", heavy_keys)  # with 5, small groups are compared by a shuffle
    monkeypatch.setattr(exact_copies, "BITS_PER_ROW", heavy_keys // 1000)  # and the filter raises false alarms
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = defaultdict(list)
    for i, text, _, _ in rows:
        groups[(text or "").translate(lower)].append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).digest()) for i in ids]
    assert_same_rows(exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(7)).collect(), want)
    assert exact_duplicates(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_copies_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert_same_rows(queries.document_copies(spark, path).collect(), con.execute(queries.DOCUMENT_COPIES_SQL).fetchall())


def test_vector_codes_equal_brute_force(spark):
    """Many rounds, so that entries move while bounds are reused; ties through copies, and vectors that cannot be used."""
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(c, 0.3, (150, 8)) for c in (-1, 0, 1)]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:40], np.zeros((30, 8), np.float32)])
    ids = random.permutation(len(vectors)).tolist()
    unusable = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    given = [(i, v.tolist(), f"l{i % 3}") for i, v in zip(ids, vectors)] + [(1000 + i, v, None) for i, v in enumerate(unusable)]
    frame = spark.createDataFrame(given, "vec_id long, embedding array<float>, near string").repartition(5)

    values = np.floor(vectors[np.argsort(ids)].astype(np.float64) * 256).astype(np.int64).reshape(-1, 4, 2)
    books = values[:20].swapaxes(0, 1).copy()
    for turn in range(7):
        distances = ((values.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = distances.argmin(2)
        if turn < 6:
            for p, e in np.ndindex(4, 20):
                if (codes[p] == e).any():
                    books[p, e] = values[codes[p] == e, p].sum(0) // (codes[p] == e).sum()
    want = [(i, f"l{i % 3}", bytes(codes[:, i].tolist()), int(distances[:, i].min(1).sum())) for i in range(len(values))]

    coded, found = compress_vectors(frame, parts=4, entries=20, rounds=6, keep=["near"])
    assert (found == books).all()
    assert sorted((r.id, r.row.near, bytes(r.code), r.error) for r in coded.collect()) == want


def test_vector_codes_of_few_large_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    coded, books = compress_vectors(spark.createDataFrame([(2, [1000.5, 2.0]), (1, [1000.25, 2.0])], schema), parts=2, rounds=0)
    assert books.tolist() == [[[256064], [256128]], [[512], [512]]]
    assert sorted((r.id, bytes(r.code), r.error) for r in coded.collect()) == [(1, b"\0\0", 0), (2, b"\1\0", 0)]
    assert compress_vectors(spark.createDataFrame([(1, None)], schema))[0].collect() == []
    with pytest.raises(ValueError, match="equally long"):
        compress_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], schema), parts=1)


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_equals_brute_force(spark, tokenizer_files):
    texts = ["the cat sat", "the cat sat on the mat the cat", "Übergrößen\t\n  和平 ", None, "", " ", "a▁b", "<|endoftext|> </s>", "the cat sat", "12345 the " * 900]
    byte_bpe, pieces = Tokenizer.from_file(tokenizer_files[0]), SentencePieceProcessor(model_file=tokenizer_files[1])
    byte_bpe.encode_special_tokens = True
    tokens_a = Codec(open(tokenizer_files[0], encoding="utf-8").read()).token_bytes()

    def piece(i):
        text = pieces.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    made, counts, held = [], Counter(), Counter()
    for text in texts:
        a = byte_bpe.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in ([tokens_a[i] for i in a], [piece(i) for i in b])]
        if text and b"".join(map(piece, b)) != f" {text}".encode():
            a, b, ends = [], [], [[], []]
        links, groups, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, side[x:y])) for side, x, y in zip((a, b), at, to)))
            links, at = [*links, (a[to[0] - 1], b[to[1] - 1])], to
        counts.update(links)
        held.update(set(links))
        made.append((len(a), len(b), links, ";".join(groups)))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [
        (i, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, (n_a, n_b, links, groups) in enumerate(made)
    ]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, place string, block int")
    found, pairs = align_tokenizers(docs.repartition(3), *tokenizer_files)
    assert_same_rows(found.collect(), want)
    assert_same_rows(pairs.collect(), [(*pair, held[pair], n, n == most[pair[1]]) for pair, n in counts.items()])
    assert align_tokenizers(docs.where("false"), *tokenizer_files)[0].collect() == []


def test_bitmaps_come_back_in_both_forms():
    for held in ([], [3], [0, 9, 17], list(range(0, 1000, 2)), list(range(1000))):
        assert unpack(pack(np.array(held, np.int64), 1000)).tolist() == held


def test_words_are_encoded_as_the_whole_text_is(tokenizer_files):
    pieces = Pieces(open(tokenizer_files[1], "rb").read())
    assert pieces.by_word
    random = np.random.default_rng(2)
    for _ in range(500):
        text = "".join(random.choice(list("  ab\n\té▁和ﬁ\0.1"), random.integers(1, 30)))
        assert pieces.encode(text) == pieces.model.encode(text), repr(text)


def test_long_white_space_and_broken_text_have_token_ids(spark, tokenizer_files):
    tokenizer = Tokenizer.from_file(tokenizer_files[0])
    texts = [" " * 2_000_000 + "a", "ab�c"]
    docs = spark.createDataFrame([(0, texts[0].encode()), (1, b"ab\xffc")], "doc_id long, data binary").select("doc_id", F.col("data").cast("string").alias("text"))
    got = {r.id: r.ids for r in encode_documents(docs, tokenizer_files[0]).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}

"""Corpus operators against brute force and exact round trips, on small made-up rows that include odd ones."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxrecon.llm.benchmark_overlap import benchmark_overlap, phrase_matches
from rxrecon.llm.repeated_bytes import remove_repeated_bytes
from rxrecon.llm.repeated_text import remove_repeats
from rxrecon.llm.simhash import fingerprint, near_duplicates
from rxrecon.llm.token_ids import decode_documents, encode_documents
from rxrecon.llm.warc import page_of, read_warc, sha1_base32, write_pages

DOCS = "doc_id long, text string, id string, row int"
PASSAGE = "the quick brown fox jumps over the lazy dog while twelve patient owls keep watch from the old barn roof"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, blank, empty, null, long and repetitive ones."""
    random = np.random.default_rng(7)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    texts = [" ".join(random.choice(words, 60)) + "." for _ in range(30)]
    texts += [texts[0], texts[0], texts[1].replace("Word", "Word", 1) + " extra", None, "", " \n\t", "short", "ab " * 3000]
    texts += [f"{texts[2]} {PASSAGE}. {texts[3]}", f"{PASSAGE}!\n{texts[4]}", PASSAGE.upper(), " ".join(random.choice(words, 9000))]
    return [(i, t, "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_near_duplicates_are_all_linked_within_three_bits(docs, rows):
    prints = [fingerprint(t and t.encode(), 3) for _, t, _, _ in rows]
    close = np.array([[((a ^ b) & (2**64 - 1)).bit_count() <= 3 for b in prints] for a in prints])
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[c].min() for c in close])
    got = {r.id: (r.fingerprint, r.component) for r in near_duplicates(docs).collect()}
    assert got == {i: (int(p), int(g)) for i, (p, g) in enumerate(zip(prints, group))}


def test_fingerprints_of_random_neighbours_meet(spark):
    from rxrecon.llm.simhash import close_fingerprints

    random = np.random.default_rng(3)
    base = random.integers(-(2**63), 2**63 - 1, 40)
    flips = [sum(1 << int(k) for k in random.choice(64, n, replace=False)) for n in [1, 2, 3, 4] * 10]
    far = np.array([int(b) % 2**64 ^ f for b, f in zip(base, flips)], np.uint64).view(np.int64).tolist()
    both = spark.createDataFrame([(int(x),) for x in [*base, *far]], "f long")
    linked = {frozenset(r) for r in close_fingerprints(both, 3).collect()}
    assert linked == {frozenset((int(a), b)) for a, b, n in zip(base, far, [1, 2, 3, 4] * 10) if n < 4}


def test_the_top_bit_counts_as_one_difference(spark):
    from rxrecon.llm.simhash import close_fingerprints

    top = -(2**63)
    prints = spark.createDataFrame([(0,), (top + 1,), (top + (2**62 + 2**61 + 2**60 + 2**59),)], "f long")
    assert {frozenset(r) for r in close_fingerprints(prints, 3).collect()} == {frozenset((0, top + 1))}


def test_repeated_bytes_equal_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, _, _ in rows:
        data = (text or "").encode()
        starts = range(len(data) - 49)
        covered = {at for p in starts if data[p : p + 50] in seen for at in range(p, p + 50)}
        want[i] = bytes(b for at, b in enumerate(data) if at not in covered)
        seen |= {data[p : p + 50] for p in starts}
    assert {r.id: bytes(r.kept) for r in remove_repeated_bytes(docs).collect()} == want


def test_repeated_sentences_stay_once_and_spans_fit(docs, rows):
    got = {r.id: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for i, text, clash, _ in rows:
        kept, spans = got[i].kept, got[i].removed
        assert got[i].row.id == clash
        if text is None:
            assert kept is None
            continue
        edges = [0, *(x for s in spans for x in (s.start, s.end)), len(text)]
        assert kept == "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    assert got[0].removed == [] and got[30].kept == "" and got[31].kept == ""


def test_repeats_of_short_lines_and_of_unspaced_scripts_are_removed(spark):
    menu = "Soup\nBread\nGreen salad\nApple pie\nTea"
    chinese = "今天的天气非常好我们去公园散步"
    texts = [
        f"Monday\n{menu}\nOpen until nine", f"Our guests liked this:\n{menu}\nSee you", f"{chinese}。\n谢谢", f"他说了别的话。{chinese}。再见",
        'She said "we will all be there by noon." Then he left.', 'Nobody knew. She said "we will all be there by noon." It rained.',
        "Thank you.", "Thank you.", "la\n" * 12,
    ]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [r.kept for r in sorted(got, key=lambda r: r.id)] == [
        texts[0], "Our guests liked this:\nSee you", texts[2], "他说了别的话。再见", texts[4], "Nobody knew. It rained.", "Thank you.", "Thank you.", "la\n" * 5 + "\n",
    ]


def test_benchmark_overlap_equals_brute_force(spark, docs, rows):
    items = [(1, PASSAGE), (2, None), (3, "..."), (4, "Short"), (5, PASSAGE), (6, "word3 no such words")]
    found = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    split = lambda t: found.findall((t or "").translate(lower))
    want = {}
    for i, text, _, _ in rows:
        words, hit, names = split(text), set(), set()
        for item, phrase in items:
            phrase = split(phrase)
            for at in range(max(len(phrase) - 12, 1) if phrase else 0):
                window = phrase[at : at + 13]
                for p in range(len(words) - len(window) + 1):
                    if words[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        names.add(str(item))
        want[i] = (len(words), len(hit), sorted(names))
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert want[40][2] == ["1", "5"]


def test_phrases_match_nearby_words_with_a_slop(spark):
    docs = spark.createDataFrame([(1, "a b x c d"), (2, "a b c"), (3, "d c b a"), (None, "z a b c")], "doc_id int, text string")
    phrases = spark.createDataFrame([(["a", "b", "c"],)], "phrase array<string>")
    starts = lambda slop: {r.id: [m.start for m in r.matches] for r in phrase_matches(docs, phrases, slop=slop).collect()}
    assert starts(0) == {1: [], 2: [0], 3: [], None: [1]}
    assert starts(1) == {1: [0], 2: [0], 3: [], None: [1]}


def test_tokens_equal_the_tokenizer_and_decode_exactly(docs, rows):
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer = Tokenizer.from_file(file)
        got = {r.id: r for r in decode_documents(encode_documents(docs, file, decode=True), file).collect()}
        for i, text, _, _ in rows:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert got[i].ids == ids
            assert got[i].text == got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_web_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/ c\r\nX: y", ""), (4, "http://d", None), (5, "http://e", "WARC/1.1\r\n\r\n")]
    write_pages(spark.createDataFrame(pages, "page_id int, url string, html string"), str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc")).withColumns({"page": page_of(F.col("record_id")), "of": page_of(F.col("refers_to")), "sha": sha1_base32(F.col("payload"))})
    got = {r.page: r for r in records.collect()}
    assert {p: (r.record_type, r.of, r.payload_bytes) for p, r in got.items()} == {
        "1": ("revisit", "2", 9), "2": ("response", None, 9), "3": ("revisit", "4", 0), "4": ("response", None, 0), "5": ("response", None, 12),
    }
    assert bytes(got["5"].payload) == b"WARC/1.1\r\n\r\n"
    assert got["2"].sha == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    bare = read_warc(spark, str(tmp_path / "warc"), payload=False, record_types=["response"])
    assert {(r.payload, r.payload_bytes) for r in bare.collect()} == {(None, 9), (None, 0), (None, 12)}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for made in (near_duplicates(empty), remove_repeats(empty), remove_repeated_bytes(empty), benchmark_overlap(empty, items), encode_documents(empty, file)):
        assert made.count() == 0

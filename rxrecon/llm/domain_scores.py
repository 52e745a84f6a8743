"""Cross-entropy difference between a target and a background language model.

A document that a model of wanted text predicts better than a model of all text is likely to be wanted too.
Both models predict each word from the one before it, over one vocabulary: every word of the corpus. No word or pair is
left out for being rare, so the counts grow with the corpus and fit in no task. They stay spread over
groups of keys. A chunk of documents sends the words and pairs it holds to their groups, which add up what all
chunks sent and answer each one with the totals of its own keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rxrecon.llm.frames import broadcast_if_small, checkpointed, slices
from rxrecon.llm.toxicity import words_of

# How many observations the prediction without the word before is worth.
PRIOR = 5.0
# Documents are counted and scored in chunks of about so many bytes, or one longer text. A frequent word reaches its group once
# per chunk: 12 million times, or 200 MB, in a corpus of 100 TB.
CHUNK_BYTES = 8 << 20
# One group of keys comes from about so many bytes of text.
GROUP_BYTES = 8 << 20
# Makes one number of a word's hash and that of the word before it.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pack(*columns: np.ndarray) -> bytes:
    """Compress equally long columns. All first bytes of a column's numbers go first, then all second ones, and so on."""
    return zstandard.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns), 3)


def unpack(payload: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns that ``pack`` was given, by their types."""
    data, found, at = np.frombuffer(zstandard.decompress(payload), np.uint8), [], 0
    widths = [np.dtype(kind).itemsize for kind in kinds]
    rows = len(data) // sum(widths)
    for kind, width in zip(kinds, widths):
        found.append(np.ascontiguousarray(data[at : at + rows * width].reshape(width, rows).T).view(kind).ravel())
        at += rows * width
    return found


def keys_of(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, word, pair): the sorted distinct keys of texts of ``sizes`` words, and each word's and pair's place in them.

    Keys of words are even, those of pairs odd. A text's first word has no pair; its own key stands in.
    """
    pairs = words.copy()
    pairs[1:] = (words[:-1] * FACTOR + words[1:]) | np.uint64(1)
    first = (sizes.cumsum() - sizes)[sizes > 0]
    pairs[first] = words[first]
    keys, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return keys, at[: len(words)], at[len(words) :]


def is_first(sizes: np.ndarray) -> np.ndarray:
    """Whether each word of texts of ``sizes`` words is its text's first."""
    found = np.zeros(sizes.sum(), bool)
    found[(sizes.cumsum() - sizes)[sizes > 0]] = True
    return found


def losses(counts: np.ndarray, total: int, kinds: int, own: tuple[np.ndarray, np.ndarray], rest: np.ndarray, places: tuple[np.ndarray, np.ndarray], first: np.ndarray) -> np.ndarray:
    """The loss in nats of each word under a model of all counted documents but the word's own.

    ``counts`` are the model's, by key, ``total`` its number of words and ``kinds`` the size of the vocabulary. ``own`` says how
    often the word's document adds to the counts of the word and the pair, and ``rest`` how many words it adds in all. With c for
    counts and K for PRIOR, p(w) = (c(w) + 1) / (total + kinds) and p(w|h) = (c(hw) + K p(w)) / (c(h) + K). This adds up to 1
    over the vocabulary and the end of the text, which is not scored.
    """
    word, pair = (counts[at] - mine for at, mine in zip(places, own))
    alone = (word + 1) / (total - rest + kinds)
    before = np.concatenate([word[:1], word[:-1]])
    return -np.log(np.where(first, alone, (pair + PRIOR * alone) / (before + PRIOR)))


def _chunks(marked: DataFrame) -> DataFrame:
    """One row per chunk: its documents, the hashes of its distinct words, and the place there of each word of the texts."""
    listed = StructType([marked.schema["id"], marked.schema["wanted"], StructField("size", LongType())])
    kind = to_arrow_type(listed)

    def emit(chunk: int, ids: list, marks: list, sizes: list, words: list) -> pa.RecordBatch:
        names, places = np.unique(np.concatenate(words), return_inverse=True)
        rows = pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(marks), pa.array(np.concatenate(sizes))], fields=list(kind))
        documents = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows, type=pa.list_(kind))
        packed = (pa.array([pack(column)], pa.binary()) for column in (names, places.astype(np.uint32)))
        return pa.RecordBatch.from_arrays([pa.array([chunk]), documents, *packed], names=["chunk", "documents", "names", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, parts = TaskContext.get().partitionId() << 32, 0, []
        for part in (part for batch in batches for part in slices(batch)):
            texts = part.column(1).to_pylist()
            found = [words_of(t) for t in texts]
            sizes = np.array([len(f) for f in found], np.int64)
            words = np.fromiter((xxhash.xxh64_intdigest(w) for f in found for w in f), np.uint64, sizes.sum())
            parts.append((part.column(0), part.column(2), sizes, words & ~np.uint64(1)))
            held += sum(len(t or b"") for t in texts)
            if held >= CHUNK_BYTES:
                yield emit(chunk, *zip(*parts))
                chunk, held, parts = chunk + 1, 0, []
        if sum(len(p[0]) for p in parts):
            yield emit(chunk, *zip(*parts))

    return marked.select("id", "text", "wanted").mapInArrow(run, f"chunk long, documents array<{listed.simpleString()}>, names binary, places binary")


def _opened(documents: pa.Array, names: bytes, places: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, wanted, sizes, words) of one chunk."""
    ids, wanted, sizes = documents.flatten().flatten()
    return ids, wanted.to_numpy(zero_copy_only=False), sizes.to_numpy(), unpack(names, np.uint64)[0][unpack(places, np.uint32)[0]]


def _sent(chunks: DataFrame, groups: int) -> DataFrame:
    """One row per chunk and group of keys: how often the chunk holds each of these keys, in all and in wanted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, documents, names, places in ([c.slice(i, 1) for c in batch.columns] for batch in batches for i in range(len(batch))):
            _, wanted, sizes, words = _opened(documents, names[0].as_py(), places[0].as_py())
            keys, word, pair = keys_of(words, sizes)
            paired, good = ~is_first(sizes), np.repeat(wanted, sizes)
            counts = [
                (np.bincount(word[use], minlength=len(keys)) + np.bincount(pair[use & paired], minlength=len(keys))).astype(np.uint32)
                for use in (np.ones(len(words), bool), good)
            ]
            group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            cuts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(keys)]
            made = [pack(np.diff(keys[a:b], prepend=np.uint64(0)), *(c[a:b] for c in counts)) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array(chunk.to_pylist() * len(made), pa.int64()), pa.array(group[cuts[:-1]] if made else [], pa.int64()), pa.array(made, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "group", "payload"])

    return chunks.mapInArrow(run, "chunk long, group long, payload binary")


def _totals(table: pa.Table) -> pa.Table:
    """Add up a group's keys over all chunks and answer each chunk in the order of its keys.

    A last row without a chunk counts the group's distinct words, all its words and those of wanted documents.
    """
    parts = [unpack(p.as_py(), np.uint64, np.uint32, np.uint32) for p in table["payload"]]
    keys, at = np.unique(np.concatenate([p[0].cumsum(dtype=np.uint64) for p in parts]), return_inverse=True)
    n, wanted = (np.bincount(at, np.concatenate([p[i] for p in parts])).astype(np.int64) for i in (1, 2))
    answers = [pack(n[own], wanted[own]) for own in np.split(at, np.cumsum([len(p[0]) for p in parts])[:-1])]
    word = keys % np.uint64(2) == 0
    sums = {"kinds": word.sum(), "n": n[word].sum(), "wanted": wanted[word].sum()}
    columns = {name: [*table[name].to_pylist(), None] for name in ("chunk", "group")} | {"payload": [*answers, None]}
    return pa.table(columns | {name: [None] * len(parts) + [int(value)] for name, value in sums.items()})


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text", wanted_id_col: str = "doc_id") -> DataFrame:
    """Score every row of ``docs`` by how much better a model of the ``wanted`` ones predicts it.

    The target model counts the documents whose ids ``wanted`` lists, the background model all of them; a document is
    scored without its own counts, so that a wanted one isn't judged by what it taught the models. Returns (id,
    n_tokens, target_loss, background_loss, difference), the losses in nats per word; a negative difference
    speaks for the document. Null and empty texts have no words and score 0. Without wanted documents the target model
    knows nothing, and its loss is the same for every word. Repeated ids in ``wanted`` count once, null ones never.
    """
    chosen = broadcast_if_small(checkpointed(wanted.select(wanted[wanted_id_col].alias("_id")).where("_id is not null").distinct()))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").cast("binary").alias("text"))
    marked = texts.join(chosen, F.col("id") == F.col("_id"), "left").select("id", "text", F.col("_id").isNotNull().alias("wanted"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks = checkpointed(_chunks(marked))
    answers = checkpointed(_sent(chunks, size // GROUP_BYTES + 1).groupBy("group").applyInArrow(_totals, "chunk long, group long, payload binary, kinds long, n long, wanted long"))
    kinds, *totals = (x or 0 for x in answers.agg(F.sum("kinds"), F.sum("n"), F.sum("wanted")).first())

    def score(table: pa.Table) -> pa.Table:
        listed = table.filter(pc.is_valid(table["names"]))
        ids, good, sizes, words = _opened(listed["documents"].combine_chunks(), listed["names"][0].as_py(), listed["places"][0].as_py())
        keys, *places = keys_of(words, sizes)
        answered = table.filter(pc.is_valid(table["payload"])).sort_by("group")["payload"]
        parts = [unpack(p.as_py(), np.int64, np.int64) for p in answered]
        both = [np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in (0, 1)]
        row, first = np.repeat(np.arange(len(sizes)), sizes), is_first(sizes)
        own = []
        for place in places:
            _, same, times = np.unique(row * len(keys) + place, return_inverse=True, return_counts=True)
            own.append(times[same])
        made = []
        for counts, total, part in zip(both, totals, (np.ones(len(sizes), bool), good)):
            inside = part[row]
            loss = losses(counts, total, kinds, [mine * inside for mine in own], (sizes * part)[row], places, first)
            made.append(np.bincount(row, loss, len(sizes)) / np.maximum(sizes, 1))
        background, target = made
        return pa.table([ids, sizes, target, background, target - background], names=names_out)

    names_out = ["id", "n_tokens", "target_loss", "background_loss", "difference"]
    fields = [StructField("n_tokens", LongType()), *(StructField(n, DoubleType()) for n in names_out[2:])]
    answered = answers.where("chunk is not null").select("chunk", "group", "payload")
    to_score = chunks.unionByName(answered, allowMissingColumns=True)
    return to_score.groupBy("chunk").applyInArrow(score, StructType([marked.schema["id"], *fields]))

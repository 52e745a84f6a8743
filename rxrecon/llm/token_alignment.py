"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

Two tokens are linked where they end at the same byte. An inverted index holds, for each linked pair of token ids, compressed
bitmaps of the documents it occurs in. Texts are indexed in blocks of a few megabytes: a block's first bitmap has
the documents that hold the pair, and further ones the binary digits of how often more than once. As blocks share no
documents, merging a pair's bitmaps is adding up how many bits they have set, so no task ever holds all of a frequent pair. The corpus-wide
counts then go back along the same bitmaps to the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from rxrecon.llm.frames import slices
from rxrecon.llm.token_ids import codec
from rxrecon.session import scratch_path

SPACE = "▁"
# Runs of spaces with the word that follows them: pieces never reach across their borders.
WORDS = re.compile(" +[^ ]*")
# Words whose pieces are remembered; the memory is emptied when it is full.
WORDS_KEPT = 100_000
LONG_WORD = 64
# Documents in a block at most, as two bytes number them.
PLACES = 1 << 16
# Bytes of text in a block, or one longer text.
BLOCK_BYTES = 6 << 20

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Pieces:
    """Encodes with a ``sentencepiece`` model whose spaces only start pieces, word by word with a memory for common ones."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.space = self.model.piece_to_id(SPACE)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) and self.model.encode("a ﬁ  b") == (
            self.model.encode("a ﬁ") + self.model.encode(" b")
        )
        self.known: dict[str, list[int]] = {" ": [self.space]}

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, before which the model puts a space. The model takes SPACE for a space, too."""
        if not self.by_word or not text:
            return self.model.encode(text)
        ids: list[int] = []
        for word in WORDS.findall(" " + text.replace(SPACE, " ")):
            found = self.known.get(word)
            if found is None:
                found = self.model.encode(word[1:])
                if len(word) <= LONG_WORD:
                    if len(self.known) >= WORDS_KEPT:
                        self.known = {" ": [self.space]}
                    self.known[word] = found
            ids += found
        return ids


class Aligner:
    """Both tokenizers with what each token stands for."""

    def __init__(self, file: str, model: bytes):
        self.codec, self.pieces = codec(file), Pieces(model)
        self.bytes_a, self.bytes_b = self.codec.token_bytes(), self.pieces.bytes
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        # What is written for a token: within a group, and at the end of its side of the group.
        ids_a, ids_b = ([str(i) for i in range(len(x))] for x in (self.bytes_a, self.bytes_b))
        self.written = np.array([f"{i}{end}" for ids, ends in ((ids_a, ",|"), (ids_b, ",;")) for end in ends for i in ids], object)

    def align(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, int, int, str]:
        """The linked ids of both sides, how many tokens each side has, and the groups as text."""
        nothing = np.zeros(0, np.int64)
        whole = (text or b"").decode("utf-8", "replace")
        if not whole:
            return nothing, nothing, 0, 0, ""
        a, b = self.codec.encode(" " + whole, special=False), self.pieces.encode(whole)
        want = b" " + text
        if b"".join(map(self.bytes_a.__getitem__, a)) != want or b"".join(map(self.bytes_b.__getitem__, b)) != want:
            return nothing, nothing, 0, 0, ""
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, shared), np.searchsorted(ends_b, shared)
        return a[last_a], b[last_b], len(a), len(b), self._groups(a, b, last_a, last_b)

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, those of the first tokenizer first."""
        from_a, from_b = a.copy(), b + 2 * len(self.bytes_a)
        from_a[last_a] += len(self.bytes_a)
        from_b[last_b] += len(self.bytes_b)
        group_a, group_b = (np.searchsorted(last, np.arange(len(x))) * 2 for last, x in ((last_a, a), (last_b, b)))
        order = np.argsort(np.concatenate([group_a, group_b + 1]), kind="stable")
        return "".join(self.written[np.concatenate([from_a, from_b])[order]])[:-1]


@lru_cache(maxsize=1)
def aligner(file: str, model: bytes) -> Aligner:
    return Aligner(file, model)


def pack(documents: np.ndarray, n: int) -> bytes:
    """A compressed bitmap of some of ``n`` documents: two bytes for each one, or one bit for each of ``n`` if that is shorter.

    The lengths of the two forms are even and odd.
    """
    size = (n + 7) // 8 | 1
    if 2 * len(documents) <= size:
        return documents.astype(np.uint16).tobytes()
    bits = np.zeros(size * 8, np.uint8)
    bits[documents] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(bitmap: bytes) -> np.ndarray:
    if len(bitmap) % 2:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))
    return np.frombuffer(bitmap, np.uint16).astype(np.int64)


def _set_bits(bitmap: F.Column) -> F.Column:
    size = F.octet_length(bitmap)
    return F.when(size % 2 == 1, F.bitmap_count(bitmap)).otherwise(F.shiftright(size, 1).cast("long"))


def postings(place: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> dict[str, list]:
    """The bitmaps of each pair of ids, from all links of a block of ``n`` documents."""
    order = np.lexsort((place, b, a))
    place, a, b = place[order], a[order], b[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)
    first = np.flatnonzero(new)
    more = np.diff(np.append(first, len(place))) - 1  # how often the document has the pair besides once
    place, a, b = place[first], a[first], b[first]
    starts = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0))) if len(a) else first
    made = []
    for start, end, highest in zip(starts.tolist(), [*starts[1:].tolist(), len(a)], np.maximum.reduceat(more, starts).tolist() if len(a) else []):
        digits = range(highest.bit_length())
        made.append([pack(place[start:end], n), *(pack(place[start:end][more[start:end] >> d & 1 == 1], n) for d in digits)])
    return {"a": a[starts].tolist(), "b": b[starts].tolist(), "bitmaps": made}


def _index(docs: DataFrame, id_col: str, text_col: str, file: str, model: bytes) -> DataFrame:
    """One row per document and one per pair of ids and block, which both name their ``block``; documents have a ``place`` in it."""
    frame = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").cast("binary").alias("text"))
    schema = StructType([
        StructField("block", LongType()), StructField("place", IntegerType()), frame.schema["id"], *(StructField(c, LongType()) for c in COUNTS),
        StructField("groups_sha256", StringType()), StructField("a", IntegerType()), StructField("b", IntegerType()),
        StructField("bitmaps", ArrayType(BinaryType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, align = to_arrow_schema(schema), aligner(file, model).align
        numbers = count(TaskContext.get().partitionId() << 32)
        cut = (whole.slice(at, PLACES) for whole in batches for at in range(0, whole.num_rows, PLACES))
        for part in (part for whole in cut for part in slices(whole, BLOCK_BYTES)):
            links, rows = [], {c: [] for c in (*COUNTS, "groups_sha256")}
            for place, text in enumerate(part.column(1)):
                a, b, n_a, n_b, groups = align(text.as_py())
                links.append((np.full(len(a), place), a, b))
                for c, v in zip(rows, (n_a, n_b, len(a), len(a), groups and hashlib.sha256(groups.encode()).hexdigest())):
                    rows[c].append(v)
            block = next(numbers)
            rows |= {"id": part.column(0).to_pylist(), "place": range(part.num_rows)}
            for made in (rows, postings(*map(np.concatenate, zip(*links)), part.num_rows)):
                size = len(made.get("place", made.get("a")))
                made["block"] = [block] * size
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) if f.name in made else pa.nulls(size, f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, schema)


def _scores(key: tuple, table: pa.Table) -> pa.Table:
    """Each document's sums over its links, from the bitmaps of one block and the counts of their pairs."""
    places, totals, best = [], [], []
    for bitmaps, links, is_best in zip(table["bitmaps"].to_pylist(), table["links"].to_pylist(), table["is_best"].to_pylist()):
        for digit, bitmap in enumerate(bitmaps):
            times = 1 << max(digit - 1, 0)
            places.append(found := unpack(bitmap))
            totals.append(np.full(len(found), links * times))
            best.append(np.full(len(found), is_best * times))
    place = np.concatenate(places)
    sums = np.zeros((2, place.max() + 1), np.int64)
    for row, values in zip(sums, (totals, best)):
        np.add.at(row, place, np.concatenate(values))
    used = np.unique(place)
    return pa.table({"block": np.full(len(used), key[0].as_py()), "place": used.astype(np.int32), "count_sum": sums[0][used], "n_best": sums[1][used]})


def align_tokenizers(
    docs: DataFrame, tokenizer_file: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Return the alignment of each document, and of each pair of ids: (a, b, documents, links, is_best).

    ``tokenizer_file`` is a byte-level ``tokenizers`` file (a) and ``piece_model`` a ``sentencepiece`` model (b). Both encode a space and
    the text, without special tokens. Tokens that end at the same byte are linked, and such ends cut the text into groups. ``documents``
    counts those that link the pair and ``links`` all links; ``is_best`` marks the pairs with the most links of their ``b``, ties included.

    Documents have ``id``, how many tokens, groups and links they have, ``n_best`` (links of best pairs), ``count_sum`` (the sum
    over links of their pair's ``links``) and ``groups_sha256``. Texts that are null, empty or that a tokenizer does not give back exactly have
    zeros and an empty digest. Rows that share an id, or have none, stay apart.
    """
    with open(tokenizer_file, encoding="utf-8") as opened:
        file = opened.read()
    with open(piece_model, "rb") as opened:
        model = opened.read()
    path = scratch_path(docs.sparkSession, "token-alignment")
    _index(docs, id_col, text_col, file, model).write.parquet(path)
    index = docs.sparkSession.read.parquet(path)
    found = index.where("a is not null").select("block", "a", "b", "bitmaps")

    links = F.transform("bitmaps", lambda m, i: F.call_function("shiftleft", _set_bits(m), F.greatest(i - 1, F.lit(0))))
    counted = found.groupBy("a", "b").agg(
        F.sum(_set_bits(F.col("bitmaps")[0])).alias("documents"),
        F.sum(F.aggregate(links, F.lit(0).cast("long"), lambda x, y: x + y)).alias("links"),
    )
    pairs_path = scratch_path(docs.sparkSession, "token-pairs")
    counted.write.parquet(pairs_path)
    counted = docs.sparkSession.read.parquet(pairs_path)
    # One row per id of the second tokenizer: its vocabulary bounds what is broadcast.
    most = F.broadcast(counted.groupBy("b").agg(F.max("links").alias("most")))
    pairs = counted.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("is_best"))

    weighed = found.join(pairs, ["a", "b"]).select("block", "bitmaps", "links", F.col("is_best").cast("long").alias("is_best"))
    scores = weighed.groupBy("block").applyInArrow(_scores, "block long, place int, count_sum long, n_best long")
    documents = index.where("place is not null").select("block", "place", "id", *COUNTS, "groups_sha256")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return documents.join(scores, ["block", "place"], "left").select("id", *COUNTS, *zero, "groups_sha256"), pairs

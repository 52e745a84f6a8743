"""Byte-pair encoding of documents that encodes text they share only once.

A rolling hash over the bytes cuts texts into chunks, so equal passages give equal chunks wherever they
stand. Chunks that occur more than once are encoded once for the whole corpus. Where two encoded pieces meet,
tokens could differ from those of the whole text; there the words around the join are encoded again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField
from tokenizers import Tokenizer

from rxrecon.llm.frames import broadcast_if_small, checkpointed, map_texts

# A chunk ends where the hash of the last WINDOW bytes has its top CUT_BITS bits 0: every 512 bytes or so.
WINDOW = 16
CUT_BITS = 9
LEAST_BYTES = 64
MULTIPLIER = 0x9E3779B1

# How byte-level tokenizers split text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern matching of tiktoken gives up on about a million white-space characters in a row.
LONG_SPACE = re.compile(r"\s{100000}")


class Codec:
    """Encodes and decodes as a tokenizer file of the ``tokenizers`` library does, without adding special tokens.

    A plain byte-level BPE whose merges are ranked as its ids are runs on ``tiktoken``, which
    gives the same ids several times as fast; any other tokenizer runs as it is.
    """

    def __init__(self, file: str):
        self.file = file
        ranks, special = self._ranks(json.loads(file))
        self.fast = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special) if ranks else None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        made = Tokenizer.from_str(self.file)
        made.no_truncation()
        made.no_padding()
        return made

    @staticmethod
    def _ranks(spec: dict) -> tuple[dict[bytes, int], dict[str, int]]:
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = (
            model["type"] == "BPE" and spec["normalizer"] is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split["add_prefix_space"] and not model.get("ignore_merges")
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        )
        merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
        made = [model["vocab"][m.replace(" ", "", 1)] for m in merges] if plain else []
        if not plain or made != sorted(made):
            return {}, {}
        # Tokens are written with printable characters: a printable byte stands for itself, the others follow from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in added}
        return {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}, special

    def encode(self, text: str, special: bool = True) -> list[int]:
        """The ids of ``text``. Strings of special tokens stand for them, or without ``special`` are ordinary text."""
        if self.fast and not LONG_SPACE.search(text):
            return self.fast.encode(text, allowed_special="all") if special else self.fast.encode_ordinary(text)
        self.tokenizer.encode_special_tokens = not special
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def token_bytes(self) -> list[bytes]:
        """What each id of a plain byte-level BPE stands for."""
        if not self.fast:
            raise ValueError("the tokenizer is no plain byte-level BPE")
        return [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]

    def decode(self, ids: list[int]) -> str:
        if self.fast:
            return self.fast.decode(ids)
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(file: str) -> Codec:
    return Codec(file)


def chunks(text: bytes) -> list[tuple[int, int]]:
    """(start, end) of the chunks of one UTF-8 text, cut between characters."""
    if len(text) <= LEAST_BYTES:
        return [(0, len(text))] if text else []
    rolling = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    size, factor = 1, MULTIPLIER
    while size < WINDOW:  # the hash of 2n bytes from those of their halves
        rolling[size:] = rolling[size:] + rolling[:-size] * np.uint32(factor)
        size, factor = 2 * size, factor * factor % 2**32
    found, start = [], 0
    for end in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if end - start >= LEAST_BYTES and len(text) > end:
            found.append((start, end))
            start = end
    return [*found, (start, len(text))]


def packed(ids: list[int]) -> bytes:
    """Token ids in two bytes each, or in four after a zero byte if one does not fit."""
    return np.array(ids, np.uint16).tobytes() if max(ids, default=0) < 2**16 else b"\0" + np.array(ids, np.int32).tobytes()


def unpacked(data: bytes) -> list[int]:
    return np.frombuffer(data[1:], np.int32).tolist() if len(data) % 2 else np.frombuffer(data, np.uint16).tolist()


def digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _word_start(text: bytes, at: int, end: int, step: int) -> int:
    """The next place from ``at`` towards ``end`` where a space follows a visible ASCII character.

    Words are always split there, whatever surrounds them. ``end`` if there is none.
    """
    at += step
    while at != end and not (text[at] == 32 and 32 < text[at - 1] < 127):
        at += step
    return at


def joined(text: bytes, done: list[int], at: int, ids: list[int], end: int, encode: Callable[[str], list[int]]) -> list[int]:
    """The ids of ``text[:end]`` from those of ``text[:at]`` and of ``text[at:end]``.

    The words on both sides of the join are encoded on their own. If these ids are the last and the first
    of the two pieces, they give way to the ids of the words together; if not, more words are taken.
    """
    left = right = at
    while True:
        left = _word_start(text, left, 0, -1) if left else 0
        right = _word_start(text, right, end, 1) if right < end else end
        tail, head = encode(text[left:at].decode()), encode(text[at:right].decode())
        if (done[len(done) - len(tail) :] == tail and ids[: len(head)] == head) or (left == 0 and right == end):
            return done[: len(done) - len(tail)] + encode(text[left:right].decode()) + ids[len(head) :]


def encode_with(text: bytes, known: dict[bytes, list[int]], encode: Callable[[str], list[int]]) -> list[int]:
    """The ids of ``text``, taking those of chunks in ``known`` (by digest) from there."""
    pieces: list[tuple[int, int, list[int] | None]] = []
    for start, end in chunks(text) if known else [(0, len(text))]:
        ids = known.get(digest(text[start:end])) if known else None
        if ids is None and pieces and pieces[-1][2] is None:
            pieces[-1] = (pieces[-1][0], end, None)
        else:
            pieces.append((start, end, ids))
    done: list[int] = []
    for start, end, ids in pieces:
        ids = encode(text[start:end].decode()) if ids is None else ids
        done = joined(text, done, start, ids, end, encode) if start else ids
    return done


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Return (id, ids) for every row of ``docs``: the token ids of its whole text.

    With ``decode``, ``decoded`` holds the text that the ids decode to, as from ``decode_documents`` but without a second pass.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file, read here and sent to the tasks. Null texts
    count as empty and have no ids; bytes that are no UTF-8 count as U+FFFD. Rows are encoded one by one, also those that share an id or have none.
    """
    with open(tokenizer_file, encoding="utf-8") as opened:
        file = opened.read()
    docs = docs.select(docs[id_col].alias("id"), F.make_valid_utf8(docs[text_col].cast("string")).alias("text"))

    def cut(with_text: bool):
        def rows(ids, texts):
            found = [(i, digest(part := t[start:end]), part if with_text else None) for i, t in zip(ids, texts) if t for start, end in chunks(t)]
            names = ("id", "digest", "chunk") if with_text else ("id", "digest")
            return dict(zip(names, zip(*found))) if found else {n: [] for n in names}

        return map_texts(docs, "id", "text", rows, [StructField(n, BinaryType()) for n in (("digest", "chunk") if with_text else ("digest",))])

    def encode_chunks(digests, parts):
        encode = codec(file).encode
        return {"id": digests, "ids": [packed(encode(p.decode())) for p in parts]}

    def encode_rest(ids, texts, shared):
        own = codec(file)
        made, decoded = [], []
        for text, row in zip(texts, shared):
            found = encode_with(text or b"", {bytes(s["digest"]): unpacked(s["ids"]) for s in row or []}, own.encode)
            made.append(np.array(found, np.int32))  # a list takes ten times the memory
            if decode:
                decoded.append(own.decode(found))
        return {"id": ids, "ids": made, "decoded": decoded}

    places = cut(with_text=False)
    repeated = broadcast_if_small(checkpointed(places.groupBy("digest").count().where("count > 1").select("digest")))
    shared = checkpointed(places.join(repeated, "digest").where("id is not null").distinct())
    once = cut(with_text=True).join(repeated, "digest").groupBy("digest").agg(F.min("chunk").alias("chunk"))
    encoded = map_texts(once, "digest", "chunk", encode_chunks, [StructField("ids", BinaryType())])
    pieces = shared.join(encoded.withColumnRenamed("id", "digest"), "digest").groupBy(F.col("id").alias("_id")).agg(
        F.collect_list(F.struct("digest", "ids")).alias("_shared")
    )
    # Only documents that share a chunk have to travel to its ids.
    holders = broadcast_if_small(checkpointed(shared.select(F.col("id").alias("_holder")).distinct()))
    sharing = docs.join(holders, F.col("id") == F.col("_holder"), "left_semi").join(pieces, F.col("id") == F.col("_id"), "left")
    alone = docs.join(holders, F.col("id") == F.col("_holder"), "left_anti").withColumn("_shared", F.lit(None).cast(pieces.schema["_shared"].dataType))
    both = sharing.select("id", "text", "_shared").unionByName(alone)
    fields = [StructField("ids", ArrayType(IntegerType())), *([StructField("decoded", StringType())] if decode else [])]
    return map_texts(both, "id", "text", encode_rest, fields, extra=["_shared"])


def decode_documents(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with each row's ids decoded into ``text``; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as opened:
        file = opened.read()

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        decode_one = codec(file).decode
        return pa.array([decode_one(x.values.to_numpy().tolist()) if x.is_valid else "" for x in ids], pa.string())

    return encoded.withColumn("text", decode(F.col(ids_col)))

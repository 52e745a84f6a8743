"""The corpus operators applied to the tables of one folder.

Each function takes a SparkSession and the folder that holds ``documents``, ``labels``, ``pages`` and
``benchmark`` (Parquet) and returns one row per document or page over the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxrecon.llm.benchmark_overlap import benchmark_overlap, is_contaminated
from rxrecon.llm.domain_scores import cross_entropy_difference
from rxrecon.llm.exact_copies import exact_duplicates
from rxrecon.llm.frames import checkpointed, join_totals
from rxrecon.llm.license_notices import license_notices
from rxrecon.llm.quality_rules import quality_verdicts
from rxrecon.llm.repeated_bytes import remove_repeated_bytes
from rxrecon.llm.repeated_text import remove_repeats
from rxrecon.llm.simhash import near_duplicates
from rxrecon.llm.token_alignment import align_tokenizers
from rxrecon.llm.token_ids import encode_documents
from rxrecon.llm.toxicity import toxicity_scores
from rxrecon.llm.vector_codes import compress_vectors
from rxrecon.llm.warc import page_of, read_warc, sha1_base32, write_pages
from rxrecon.session import scratch_path
from rxrecon.sources.tables import read_table

# One document in FOLDS is held out from training the toxicity models.
FOLDS = 5


def held_out(id_col: str) -> F.Column:
    """Whether a row is held out: its id's text has a CRC-32 divisible by FOLDS."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def document_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, distance=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    scores = toxicity_scores(read_table(spark, base_dir, "documents"), labels)
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's rule statistics and whether it is kept."""
    verdicts = quality_verdicts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return verdicts.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score",
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the lines and sentences that an earlier document already has."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), F.col("kept").alias("text"), F.size("removed").alias("n_removed"), "removed")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    ``tokenizer_file`` defaults to the byte-level BPE in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode_documents(read_table(spark, base_dir, "documents"), file, decode=True)
    return tokens.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each document's words stand in benchmark passages, and from which items."""
    overlap = benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return overlap.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices in each document."""
    found = license_notices(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def document_domain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much closer each document is to those labelled as good than to the corpus as a whole."""
    good = read_table(spark, base_dir, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, base_dir, "documents"), good).withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives and list their records as read back, digests taken from what was read."""
    pages = read_table(spark, base_dir, "pages")
    path = scratch_path(spark, "warc")
    write_pages(pages, path)
    number = pages.schema["page_id"].dataType
    digest = F.when(F.col("payload").isNull(), F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(sha1_base32(F.col("payload")))
    return read_warc(spark, path).select(
        page_of(F.col("record_id")).cast(number).alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        page_of(F.col("refers_to")).cast(number).alias("refers_to"),
    )


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document remains without the strings that an earlier document already has."""
    cut = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents with equal text stays, and how many they are."""
    found = exact_duplicates(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding as 16 codebook numbers, with its error and that of all embeddings with its label."""
    found, books = compress_vectors(read_table(spark, base_dir, "embeddings"), parts=16, entries=64, rounds=2, keep=["label"])
    coded = checkpointed(found.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "row.label"))
    totals = checkpointed(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    books_digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    both = join_totals(coded, totals, "label", "n", coded.count())
    return both.select("vec_id", "code", "error", "label_error", F.lit(books_digest).alias("codebooks_sha256"))


def tokenizer_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece-based tokenizer line up in each document.

    ``tokenizer_dir`` holds both tokenizers and defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    documents, _ = align_tokenizers(read_table(spark, base_dir, "documents"), *files)
    return documents.withColumnRenamed("id", "doc_id")

"""Clean a text corpus for training, stage by stage, and turn it into token ids.

A stage takes the documents that the one before it kept, and all but the last return documents again, with the same
columns. ``run`` writes each stage's result to the shared checkpoint folder before the next one reads it, so a
lost executor or a failed stage costs no finished work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxrecon.llm.benchmark_overlap import benchmark_overlap, is_contaminated
from rxrecon.llm.frames import broadcast_if_small, checkpointed
from rxrecon.llm.queries import held_out
from rxrecon.llm.repeated_text import remove_repeats
from rxrecon.llm.simhash import near_duplicates
from rxrecon.llm.token_ids import encode_documents
from rxrecon.llm.toxicity import toxicity_scores
from rxrecon.session import scratch_path
from rxrecon.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in the one column of ``ids``; documents without an id stay."""
    return docs.join(broadcast_if_small(checkpointed(ids.toDF("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not. An empty or null text is kept."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    return toxicity_scores(docs, labels, carry=True).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without words are near duplicates of each other. Rows that share an id stay or go together.
    """
    return _without(docs, near_duplicates(docs, shingle=3, distance=3).where("id <> component").select("id"))


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines and sentences that an earlier document has. A document stays even if all its text is cut."""
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return remove_repeats(docs).select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    return _without(docs, benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).where(is_contaminated()).select("id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text they decode to. The tokenizer is in the folder TOKENIZER_DIR names."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode_documents(docs, file, decode=True)
    return tokens.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

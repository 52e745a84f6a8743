"""The corpus pipeline from its first stage to its last, on the smallest tables."""

import os

import pytest

import corpus_pipeline
from rxrecon.llm.token_ids import codec


def test_pipeline_drops_copies_and_encodes_the_rest(spark, sf_tiny):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, sf_tiny).collect()
    given = {r.doc_id for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id").collect()}
    ids, texts = [r.doc_id for r in rows], [r.text for r in rows if r.text]
    assert len(ids) == len(set(ids)) and set(ids) < given and len(ids) > len(given) / 2
    assert len(texts) == len(set(texts))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = codec(file.read())
    assert all(r.ids == tokenizer.encode(r.text) and r.n_tokens == len(r.ids) for r in rows)

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")
def test_every_kept_document_is_tokenized(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, root)
    assert 0 < tokens.count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").isEmpty()
    assert tokens.where("NOT decodes OR n_tokens = 0").isEmpty()

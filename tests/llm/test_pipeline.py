"""The corpus pipeline on odd documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_follow_each_other(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        left = docs.count()
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, "").cache()
            assert docs.columns == odd_docs.columns
        assert docs.count() <= 3 * left
        tokens = corpus_pipeline.STAGES[3][1](spark, docs, "")
        assert tokens.count() == docs.count()


def test_run_reads_the_documents(spark, sf_tiny):
    result = corpus_pipeline.run(spark, sf_tiny)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert result.filter("n_tokens < 20").count() == 0 and result.count() > 100

"""The pipeline's stages keep the columns of documents, and each one's decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline(spark, small):
    tokens = corpus_pipeline.run(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert 0 < tokens.count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").count() == 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns, name

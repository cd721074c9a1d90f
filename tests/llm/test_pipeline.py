"""Every stage of the corpus pipeline on odd rows, and the pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert after.count() > 0.5 * docs.count(), name
        assert stage(spark, empty, odd).count() == 0, name


def test_run(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == ["doc_id", "ids", "decoded"]
    assert out.select("doc_id").distinct().count() > 500

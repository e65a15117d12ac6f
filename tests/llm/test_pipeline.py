"""The chain of stages: each one's decisions take effect and columns stay."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, sf001, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == documents.columns
        ids = {r[0] for r in kept.select("doc_id").collect()}
        assert ids and ids <= {r[0] for r in docs.select("doc_id").collect()}, name
        assert kept.count() == len(ids)
        docs = spark.createDataFrame(kept.collect(), documents.schema)
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.where("taken <= 0").count() == 0 and {r[0] for r in mixed.select("doc_id").collect()} <= ids


def test_odd_and_empty_tables(spark, odd, empty, tmp_path):
    spark.createDataFrame([(1, "What is it? same row twice")], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    for docs in (odd, empty):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, str(tmp_path)).count() <= docs.count()

"""The stages of the corpus pipeline follow one another on stored and on odd documents."""

import corpus_pipeline
from viewsight.llm.benchmark_leaks import benchmark_leaks


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept.count(), stage(spark, kept, sf001)
        assert kept.columns == docs.columns and kept.count() < before
    assert benchmark_leaks(kept, spark.read.parquet(f"{sf001}/benchmark.parquet")).count() == 0
    found = corpus_pipeline.run(spark, sf001).collect()
    assert found and {r.doc_id for r in found} <= {r.doc_id for r in kept.collect()}
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens

"""The corpus pipeline over the small tables: every stage hands on whole documents."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    left = docs.limit(300)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, odd).checkpoint()
        assert left.columns == docs.columns
        counts.append(left.count())
    assert counts[1] <= counts[0] <= 300 and counts[2] == counts[1]
    packed = corpus_pipeline.STAGES[-1][1](spark, left, odd)
    assert packed.select("doc_id").distinct().count() == left.select("doc_id").distinct().count()

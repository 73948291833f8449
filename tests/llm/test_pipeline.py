"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, sf001)
        assert rows.columns == docs.columns
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == ["doc_id", "ids"]
    assert sorted(r["doc_id"] for r in result.select("doc_id").collect()) == sorted(r["doc_id"] for r in rows.select("doc_id").collect())


def test_no_documents_and_none_that_pass(spark, tmp_path, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    short = docs.limit(3).withColumn("text", F.lit("too few words"))
    for name, table in (("empty", docs.limit(0)), ("rejected", short)):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        result = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert result.columns == ["doc_id", "ids"] and result.count() == 0

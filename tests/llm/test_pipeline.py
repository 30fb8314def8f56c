"""The whole corpus pipeline on a small table and on an empty one."""

from __future__ import annotations

import corpus_pipeline


def test_documents_become_sequences(spark, small, scratch_dir):
    packed = corpus_pipeline.run(spark, small)
    assert packed.count() > 100
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(f"{small}/documents.parquet").count()
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_mixing_does_not_favour_poor_text(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    poor = spark.read.parquet(f"{medium}/labels.parquet").filter("quality = 0").select("doc_id")

    def share(table):
        words = table.selectExpr("doc_id", "length(text) as n")
        return words.join(poor, "doc_id").agg({"n": "sum"}).first()[0] / words.agg({"n": "sum"}).first()[0]

    assert share(corpus_pipeline.mix_domains(spark, docs, medium)) < share(docs)

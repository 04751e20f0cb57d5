"""The whole preparation of a corpus on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard"]
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids and ids < {r.doc_id for r in docs.select("doc_id").collect()}

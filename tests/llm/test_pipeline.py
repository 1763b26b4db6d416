"""The corpus pipeline on the odd copy of the stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_all_stages_run_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, folder), name)
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    assert docs.select("doc_id").distinct().count() == corpus_pipeline.packed(spark, docs, folder).select("doc_id").distinct().count()

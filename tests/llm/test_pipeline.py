"""The whole corpus pipeline on the small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf_small)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_small).columns == docs.columns

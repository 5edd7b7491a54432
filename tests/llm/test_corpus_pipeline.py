"""The corpus pipeline over the smallest tables."""

import os

import corpus_pipeline


def test_stages_narrow_the_corpus(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    found = corpus_pipeline.run(spark, base).collect()
    assert 0 < len(found) < len(ids) and {r.doc_id for r in found} < ids
    assert all(r.exact and 4 * r.n_tokens == len(r.ids) for r in found)
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality rules"

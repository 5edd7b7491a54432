"""Boosted trees on a known rule, and accuracy on held-out documents."""

import numpy as np

from logflow.llm import quality_classifier as qc
from logflow.llm.boosted_trees import fitted


def test_trees_learn_a_rule():
    rng = np.random.default_rng(1)
    rows = rng.random((4_000, 5))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 3] > 0.6)).astype(float)
    model = fitted(rows[:3_000], labels[:3_000])
    assert ((model.score(rows[3_000:]) >= 0.5) == labels[3_000:]).mean() > 0.95
    assert fitted(rows[:0], labels[:0]).score(rows[:3]).tolist() == [0.5] * 3


def test_held_out_documents(spark, sf_dir):
    docs, labels = [spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")]
    scores = qc.scored_documents(docs, labels)
    assert scores.count() == docs.count()
    measured = scores.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in measured]) > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", None), (2, "x " * 50_000, 5), (2, "x " * 50_000, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    found = qc.scored_documents(docs, labels).collect()
    assert len(found) == 4 and {r.score for r in found} == {0.5}
    assert qc.scored_documents(docs.limit(0), labels).count() == 0

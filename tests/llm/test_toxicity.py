"""Toxicity scores on held-out documents, and the parts they are made of."""

import numpy as np

from logflow.llm import toxicity as tx
from logflow.llm.toxicity import ToxicityModel


def test_toxic_windows_gain_bytes():
    model = ToxicityModel((" wretched", " vile "), (" kind",))
    found = tx.advantages(model, "Some plain words about the weather and more. " * 3 + "a vile thing, wretched")
    assert found[3:].sum() == 1 and found.sum() == 4
    assert tx.advantages(model, None).sum() == tx.advantages(model, " \n ").sum() == 0


def test_scores_never_fall():
    rng = np.random.default_rng(1)
    values, weights = rng.random(50), rng.integers(1, 9, 50)
    found = tx.rising(values, weights)
    assert (np.diff(found) >= 0).all() and np.isclose(found @ weights, values @ weights)
    assert tx.rising(np.array([3.0, 1.0, 5.0]), np.array([1, 3, 1])).tolist() == [1.5, 1.5, 5.0]


def test_entries_tell_the_texts_apart():
    rng = np.random.default_rng(2)
    own, other = rng.random((400, 6)) < 0.5, rng.random((4_000, 6)) < 0.5
    own[:, 2], other[:, 2] = rng.random(400) < 0.6, False
    own[:, 4], other[:, 4] = ~own[:, 2] & (rng.random(400) < 0.8), False
    assert tx.telling_entries(own, other, list("abcdef")) == ("c", "e")


def test_held_out_documents(spark, sf_dir):
    docs, labels = [spark.read.parquet(f"{sf_dir.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels")]
    scores = tx.scored_documents(docs, tx.toxicity_model(tx.labelled_texts(docs, labels)))
    measured = scores.where("held_out").join(labels, "doc_id").toPandas()
    toxic, predicted = measured["toxic"] == 1, measured["predicted"] == 1
    assert predicted[toxic].mean() > 0.6 and predicted[~toxic].mean() < 0.02
    assert scores.count() == docs.count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", None), (2, "x " * 50_000, 5), (2, "x " * 50_000, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    found = tx.scored_documents(docs, tx.toxicity_model(tx.labelled_texts(docs, labels))).collect()
    assert len(found) == 4 and {r.score for r in found} == {0.0}
    assert tx.scored_documents(docs.limit(0), ToxicityModel((), ())).count() == 0

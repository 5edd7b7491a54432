"""Hard negatives against a ranking of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<float>, rank int"


def brute_force(rows):
    whole = {}
    for i, label, vector, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            whole[i] = min(whole.get(i, row), row)
    out = []
    for anchor in (i for i in whole if i % 4 == 0):
        label, vector = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, x) for i, (x, v) in whole.items() if i != anchor)
        for p, positive in [(-s, i) for s, i, x in ranked if x == label][:5]:
            inside = [(-s, i) for s, i, x in ranked if x != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(anchor, positive, k + 1, i, p, s) for k, (s, i) in enumerate(inside)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.3, (4, 6))
    rows = [(i, int(rng.integers(0, 4)), None, 1) for i in range(300)]
    rows = [(i, label, (centres[label] + rng.normal(0, 0.2, 6)).tolist(), 1) for i, label, _, _ in rows]
    rows += [(300 + i, i % 3, [0.25] * 6, None) for i in range(60)]  # ties
    rows += [(400, 1, [0.0] * 6, 1), (404, 2, [0.5], 1), (405, 1, [], 1), (408, 9, [0.1] * 6, 1), (408, 9, [0.1] * 6, 1), (412, 3, [0.3] * 6, 1), (412, 2, [0.4] * 6, 1)]
    return rows + [(416, None, [0.1] * 6, 1), (420, 1, None, 1), (424, 1, [None] * 6, 1), (428, 1, [math.nan] * 6, 1), (432, 1, [math.inf] * 6, 1), (None, 1, [0.1] * 6, 1)]


@pytest.mark.parametrize("limits", [(16_384, 4_096), (5, 20)])
def test_matches_a_ranking_of_all_rows(spark, monkeypatch, limits):
    monkeypatch.setattr(hn, "BLOCK_ROWS", limits[0])
    monkeypatch.setattr(hn, "PART_ANCHORS", limits[1])
    monkeypatch.setattr(hn, "FIRST_DEPTH", 2)
    rows = made_up_rows()
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 4 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_large_components_and_empty_table(spark):
    rows = [(0, 1, [3e38, 1.0], 1), (1, 1, [3e38, 0.0], 1), (2, 2, [30_000.0, 0.0], 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    most = (256 * 65_536) ** 2
    assert [tuple(r) for r in hn.hard_negatives(docs, F.col("id") == 0).collect()] == [(0, 1, 1, 2, most, 256 * 65_536 * 256 * 30_000)]
    assert hn.hard_negatives(docs.limit(0), F.col("id") == 0).count() == 0


def test_reading_stops_early():
    """Rows far from the anchor are never scored."""
    rng = np.random.default_rng(3)
    vectors = np.sort(rng.integers(0, 1_000, (5_000, 1)), axis=0) + rng.integers(0, 3, (5_000, 4))
    lists = hn.SortedLists(vectors)
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            scored.extend(np.atleast_1d(rows).tolist())
            return np.asarray(super().__getitem__(rows))

    lists.vectors = lists.vectors.view(Watched)
    every = np.array([hn.ANY_SCORE])
    ((rows, scores),) = lists.best(np.array([5, 1, 2, 3]), np.ones(5_000, bool), -every, every, 10)
    expected = np.lexsort((np.arange(5_000), -(vectors @ [5, 1, 2, 3])))[:10]
    assert rows.tolist() == expected.tolist() and len(scored) < 500

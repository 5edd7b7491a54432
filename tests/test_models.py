"""Model jobs: invariants rather than exact ids or coefficients."""

import random

import numpy as np
from pyspark.sql import functions as F

from logflow.operators import readings as rd
from logflow.operators.clusters import SUMMARY, fit_all, summary
from logflow.operators.sketches import frequent_items
from logflow.operators.usage import distinct_users_approx


def _points(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        c = i % 3
        rows.append(([c * 10 + rnd.gauss(0, 1) for _ in range(11)],))
    return spark.createDataFrame(rows, "features array<double>")


def test_kmeans_is_a_fixed_point(spark):
    pts = _points(spark)
    centres, sizes, cost = rd.kmeans(pts, k=3, max_iter=20, seed=1)
    assert sum(sizes) == 300 and all(s > 0 for s in sizes)
    assigned = rd.assign(pts, centres).collect()
    recomputed = sum(r.distance for r in assigned)
    assert abs(recomputed - cost) < 1e-6 * max(1.0, cost)
    for i, c in enumerate(centres):
        members = [r.features for r in assigned if r.cluster == i]
        mean = [sum(v[j] for v in members) / len(members) for j in range(11)]
        assert all(abs(a - b) < 1e-9 for a, b in zip(mean, c))


def test_sweep_k1_is_total_sum_of_squares(spark):
    pts = _points(spark, n=60)
    rows = dict((k, cost) for k, cost, _ in rd.kmeans_sweep(pts, ks=[1, 2]))
    data = [r.features for r in pts.collect()]
    mean = [sum(v[j] for v in data) / len(data) for j in range(11)]
    total = sum(sum((v[j] - mean[j]) ** 2 for j in range(11)) for v in data)
    assert abs(rows[1] - total) < 1e-6 * total and rows[2] < rows[1]


def test_sweep_skips_k_above_distinct_points(spark):
    pts = spark.createDataFrame([([1.0] * 11,), ([1.0] * 11,), ([2.0] * 11,)], "features array<double>")
    assert [k for k, _, _ in rd.kmeans_sweep(pts, ks=[1, 2, 3])] == [1, 2]


def test_sweep_fits_all_k_in_the_same_scans(spark):
    """Every fit is a fixed point, and more fits start no more jobs than the slowest one alone."""
    pts = _points(spark, n=200).repartition(5)
    context = spark.sparkContext

    def jobs(ks):
        context.setJobGroup(f"fit {ks}", "")
        fits = fit_all(pts, ks, max_iter=50, seed=2)
        return fits, len(context.statusTracker().getJobIdsForGroup(f"fit {ks}"))

    fits, together = jobs(list(range(1, 8)))
    alone = [jobs([k])[1] for k in fits]
    context.setJobGroup("other", "")
    assert together <= max(alone) + 1 < sum(alone)
    data = np.array([r.features for r in pts.collect()])
    for k, fit in fits.items():
        distances = ((data[:, None] - fit.centres) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        assert np.bincount(nearest, minlength=k).tolist() == fit.sizes.tolist() and fit.sizes.min() > 0
        assert np.isclose(distances.min(axis=1).sum(), fit.cost)
        assert all(np.allclose(data[nearest == i].mean(axis=0), fit.centres[i]) for i in range(k))


def test_summary_counts_repeated_points_exactly(spark):
    pts = spark.range(30000).select(F.array(*[(F.col("id") % 3000 + j).cast("double") for j in range(2)]).alias("p"))
    one, many = (summary(pts.repartition(n), "p") for n in (1, 7))
    assert len(one[0]) == SUMMARY and set(one[1]) == {10.0}
    assert np.array_equal(one[0], many[0]) and np.array_equal(one[1], many[1])


def test_clusters_of_no_points(spark):
    assert fit_all(spark.createDataFrame([], "features array<double>"), [1, 2]) == {}


def test_split_depends_only_on_key(spark):
    df = spark.range(20000).select(F.lit("p").alias("path"), F.col("id").cast("int").alias("line_no"))
    a = df.select("path", "line_no", rd.split_side(["path", "line_no"], 100).alias("s"))
    b = df.repartition(7).select("path", "line_no", rd.split_side(["path", "line_no"], 100).alias("s"))
    joined = a.join(b.withColumnRenamed("s", "s2"), ["path", "line_no"])
    assert joined.where("s <> s2").count() == 0
    share = a.where("s = 'train'").count() / 20000
    assert abs(share - 0.7) < 0.02


def test_readings_parse_odd_lines(spark):
    rows = [
        ("﻿1,2,3,4,5,6,7,8,9,10,11,1",),
        (" 1 ,2,3,4,5,6,7,8,9,10,11,0",),
        ("a,b,c,d,e,f,g,h,i,j,k,label",),  # header
        ("1,2,3,4,5,6,7,8,9,10,NaN,0",),
        ("1,2,3,4,5,6,7,8,9,10,,0",),
        ("2,3,4,5,6,7,8,9,10,11,1",),  # first feature missing
        ("1,2,3,4,5,6,7,8,9,10,11,2",),
    ]
    df = spark.createDataFrame([("p", i, r[0]) for i, r in enumerate(rows)], "path string, line_no int, line string")
    got = rd.parse_readings(df).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [0, 1] and got[0].label == 1.0 and got[1].features[0] == 1.0


def test_frequent_items_error_bound(spark):
    rnd = random.Random(3)
    words = [f"w{min(int(rnd.paretovariate(1.2)), 5000)}" for _ in range(50000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    est = {r.word: r.estimate for r in frequent_items(df, top=20, tracked=1024).collect()}
    true = {}
    for w in words:
        true[w] = true.get(w, 0) + 1
    n = len(words)
    assert len(est) <= 20
    for w, e in est.items():
        assert 0 <= true[w] - e <= n / 201
    twentieth = sorted(true.values(), reverse=True)[19]
    for w, c in true.items():
        if c > twentieth + 2 * n / 201:
            assert w in est


def test_distinct_users_estimate_within_bound(spark):
    rows = [(f"2026-11-0{1 + i % 3} 10:00:00", f"u{i % 5000}") for i in range(60000)]
    df = spark.createDataFrame(rows, "t string, user_name string").select(F.to_timestamp("t").alias("ts"), "user_name")
    for r in distinct_users_approx(df).collect():
        exact = len({f"u{i % 5000}" for i in range(60000) if f"2026-11-0{1 + i % 3}" == r.day})
        assert abs(r.users_estimate - exact) <= 0.05 * exact


def test_bundle_scoring_matches_spark_mlp(spark, tmp_path):
    """The NumPy forward pass of an exported bundle predicts what the fitted
    pyspark.ml model predicts."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import array_to_vector

    from logflow.operators.bundles import perceptron_layers, save_bundle, score_with_bundle

    rnd = random.Random(5)
    rows = []
    for i in range(300):
        c = i % 3
        rows.append((i, [c + rnd.gauss(0, 0.3) for _ in range(4)], c))
    df = spark.createDataFrame(rows, "sample_id bigint, features array<double>, cls int")
    train = df.select(array_to_vector("features").alias("v"), F.col("cls").cast("double").alias("label"))
    model = MultilayerPerceptronClassifier(featuresCol="v", layers=[4, 5, 3], seed=1, maxIter=100).fit(train)
    path = save_bundle(spark, perceptron_layers(model, [0.0] * 4, [1.0] * 4), str(tmp_path / "bundle"))
    ours = {r.sample_id: r.cls for r in score_with_bundle(df, path).collect()}
    theirs = model.transform(df.select("sample_id", array_to_vector("features").alias("v")))
    expected = {r.sample_id: int(r.prediction) for r in theirs.collect()}
    assert ours == expected


def test_bundle_by_hand(spark, tmp_path):
    """Two inputs; the hidden units are the positive parts of x - y and y - x."""
    from logflow.operators.bundles import load_bundle, save_bundle, score_with_bundle

    layers = [
        (np.array([[1.0, -1.0], [-1.0, 1.0]]), np.zeros(2), "positive part"),
        (np.array([[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]), np.array([0.0, 0.0, 0.5]), "none"),
    ]
    path = save_bundle(spark, layers, str(tmp_path / "bundle"))
    assert [activation for _, _, activation in load_bundle(spark, path)] == ["positive part", "none"]
    rows = spark.createDataFrame([(1, [3.0, 1.0]), (2, [1.0, 3.0]), (3, [1.0, 1.0]), (4, [1.5, 1.0])], "id int, features array<double>")
    # The last row ties units 0 and 2: the first one counts.
    assert {r.id: r.cls for r in score_with_bundle(rows, path).collect()} == {1: 0, 2: 1, 3: 2, 4: 0}


def test_bundle_takes_the_scaling_of_features(spark):
    from types import SimpleNamespace

    from logflow.operators.bundles import network_outputs, perceptron_layers

    flat = np.arange(1.0, 9.0) / 10
    model = SimpleNamespace(weights=SimpleNamespace(toArray=lambda: flat[:6]), getLayers=lambda: [2, 2])
    rows = np.array([[3.0, 5.0], [-1.0, 2.0]])
    plain, scaled = (perceptron_layers(model, mean, std) for mean, std in (([0, 0], [1, 1]), ([1, 2], [2, 4])))
    assert np.allclose(network_outputs(scaled, rows), network_outputs(plain, (rows - [1, 2]) / [2, 4]))

"""Labelled sensor readings and the models fitted on them.

Points are ``array<double>`` columns at the API; ``pyspark.ml`` vectors are
used only inside model fitting. Iterative algorithms run as one distributed
job per iteration; only model parameters (k centres of eleven numbers, a
weight vector) come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.vectors import all_present, decimal_field, parse_numbers, squared_distance
from logflow.operators.clusters import fit_all

N_FEATURES = 11


def parse_readings(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Valid lines as (features[11], label): one leading byte-order mark
    removed, comma split, fields trimmed of spaces; exactly twelve fields, the
    first eleven finite decimals and the twelfth 0 or 1. Others give no row."""
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    fields = F.transform(F.split(text, ",", -1), lambda x: F.trim(x))
    nums = parse_numbers(fields)
    label = F.get(nums, N_FEATURES)
    parsed = lines.select(*keep, F.size(fields).alias("_n"), F.slice(nums, 1, N_FEATURES).alias("features"), label.alias("label"))
    return parsed.where(
        (F.col("_n") == N_FEATURES + 1) & all_present(F.col("features")) & F.col("label").isin(0.0, 1.0)
    ).drop("_n")


def parse_scoring_lines(lines: DataFrame) -> DataFrame:
    """``sample_id`` then eleven features, comma separated and space-trimmed;
    lines with another field count or a non-finite field give no row."""
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda x: F.trim(x))
    sid = F.get(fields, 0)
    nums = parse_numbers(F.slice(fields, 2, N_FEATURES))
    parsed = lines.select(
        F.size(fields).alias("_n"),
        F.when(sid.rlike(r"^[+-]?[0-9]+\z"), sid.try_cast("bigint")).alias("sample_id"),
        nums.alias("features"),
    )
    return parsed.where(
        (F.col("_n") == N_FEATURES + 1) & F.col("sample_id").isNotNull() & all_present(F.col("features"))
    ).drop("_n")


def _centre_literal(c: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in c])


def nearest(points: Column, centres: list[list[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre; lowest index on ties."""
    dists = F.array(*[squared_distance(points, _centre_literal(c)) for c in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def assign(points: DataFrame, centres: list[list[float]], col: str = "features") -> DataFrame:
    idx, dist = nearest(F.col(col), centres)
    return points.withColumn("cluster", idx).withColumn("distance", dist)


def kmeans(points: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 0, col: str = "features") -> tuple[list[list[float]], list[int], float]:
    """(centres, sizes, cost) of a k-means fit that further steps would not change; no
    cluster is empty. Nothing if there are fewer than k distinct points."""
    fit = fit_all(points, [k], max_iter, seed, col).get(k)
    return (fit.centres.tolist(), fit.sizes.tolist(), fit.cost) if fit else ([], [], 0.0)


def kmeans_sweep(points: DataFrame, ks=range(1, 11), max_iter: int = 1000, seed: int = 0, col: str = "features") -> list[tuple[int, float, int]]:
    """(k, cost, elapsed ms) per k, all fitted in the same scans; a k above the
    number of distinct points is skipped."""
    return [(k, fit.cost, fit.elapsed_ms) for k, fit in fit_all(points, list(ks), max_iter, seed, col).items()]


def split_side(key_cols: list[str], seed: int, weights: tuple[float, float] = (0.7, 0.3)) -> Column:
    """``train``/``test`` from a 64-bit hash of the key and the seed: the side
    of a row depends only on its key, never on partitioning or order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    share = weights[0] / (weights[0] + weights[1])
    return F.when(u < share, "train").otherwise("test")


def logistic_fit(train: DataFrame, col: str = "features", label: str = "label"):
    """Binomial logistic regression with intercept and no regularisation."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = train.select(array_to_vector(col).alias("v"), F.col(label).alias("label"))
    lr = LogisticRegression(featuresCol="v", labelCol="label", family="binomial", fitIntercept=True, regParam=0.0, maxIter=200, tol=1e-9)
    return lr.fit(data)


def logistic_accuracy(model, test: DataFrame, col: str = "features", label: str = "label") -> DataFrame:
    """(total, correct, rate): prediction 1 when P(1) >= 0.5; rate rounded
    half-up to 4 places."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    scored = model.transform(test.select(array_to_vector(col).alias("v"), F.col(label).alias("label")))
    p1 = F.get(vector_to_array("probability"), 1)
    pred = F.when(p1 >= 0.5, 1.0).otherwise(0.0)
    return accuracy(scored.select(pred.alias("pred"), "label"), "pred", "label")


def accuracy(pairs: DataFrame, pred: str, truth: str) -> DataFrame:
    agg = pairs.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(pred) == F.col(truth)).alias("correct"))
    return agg.select("total", "correct", F.round(F.try_divide(F.col("correct"), F.col("total")), 4).alias("rate"))


def linear_scores(features: Column, weights: list[list[float]], bias: list[float]) -> Column:
    from logflow.functions.vectors import dot

    return F.array(*[dot(features, _centre_literal(w)) + F.lit(float(b)) for w, b in zip(weights, bias)])


def onehot_classes(labels: DataFrame) -> DataFrame:
    from logflow.functions.vectors import first_argmax

    vals = F.transform(F.split(F.col("onehot"), ",", -1), lambda x: decimal_field(F.trim(x)))
    return labels.select("sample_id", vals.alias("_v")).where(all_present(F.col("_v")) & (F.size("_v") > 0)).select(
        "sample_id", first_argmax(F.col("_v")).alias("cls")
    )


def class_message(cls: Column) -> Column:
    return F.when(cls == 0, F.lit("normal")).otherwise(F.format_string("fault type %d", cls))

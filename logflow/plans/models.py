"""Model jobs over labelled readings (``train_lines``) and readings to score
(``score_lines``, ``score_labels``)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from logflow.functions.vectors import first_argmax
from logflow.operators import readings as rd
from logflow.operators.bundles import fit_mlp_bundle, save_bundle, score_with_bundle
from logflow.session import new_work_dir
from logflow.sources.tables import read_table

# Default centres for nearest-centre assignment: two typical readings, one of
# the normal class and one of the fault class.
DEFAULT_CENTRES = [
    [122, 21.5, 97.5, -1.75, 1512.5, 7.5, 4140, 5, -50, 40, 3.5],
    [158, 48.5, 142.5, 5.75, 1647.5, 28.5, 4260, 155, 130, 100, 12.5],
]


def readings(spark: SparkSession, base: str) -> DataFrame:
    return rd.parse_readings(read_table(spark, base, "train_lines"))


def reading_feature_parse(spark: SparkSession, base: str) -> DataFrame:
    return readings(spark, base).select("path", F.col("line_no").cast("int"), "features", "label")


def kmeans_fit(spark: SparkSession, base: str, k: int = 2, max_iter: int = 20, seed: int = 0) -> DataFrame:
    centres, sizes, cost = rd.kmeans(readings(spark, base).select("features"), k=k, max_iter=max_iter, seed=seed)
    schema = StructType(
        [
            StructField("cluster", IntegerType()),
            StructField("centre", ArrayType(DoubleType())),
            StructField("size", LongType()),
            StructField("cost", DoubleType()),
        ]
    )
    return spark.createDataFrame([(i, c, s, cost) for i, (c, s) in enumerate(zip(centres, sizes))], schema)


def nearest_centre_assign(spark: SparkSession, base: str, centres: list[list[float]] | None = None) -> DataFrame:
    centres = centres or DEFAULT_CENTRES
    return rd.assign(readings(spark, base), [list(map(float, c)) for c in centres]).select(
        "path", F.col("line_no").cast("int"), "cluster", "distance"
    )


def kmeans_sweep(spark: SparkSession, base: str, ks=range(1, 11), max_iter: int = 1000, seed: int = 0) -> DataFrame:
    rows = rd.kmeans_sweep(readings(spark, base).select("features"), ks=ks, max_iter=max_iter, seed=seed)
    return spark.createDataFrame(rows, "k int, cost double, elapsed_ms bigint")


def train_test_split(spark: SparkSession, base: str, weights=(0.7, 0.3), seed: int = 100) -> DataFrame:
    return readings(spark, base).select(
        "path", F.col("line_no").cast("int"), rd.split_side(["path", "line_no"], seed, weights).alias("side")
    )


def fault_logistic_train_eval(spark: SparkSession, base: str, seed: int = 100, model_path: str | None = None) -> DataFrame:
    """Fit on the train side, save the model, report test accuracy."""
    data = readings(spark, base).withColumn("side", rd.split_side(["path", "line_no"], seed))
    model = rd.logistic_fit(data.where(F.col("side") == "train"))
    path = model_path or new_work_dir(spark, "fault_logistic_model")
    model.write().overwrite().save(path)
    return rd.logistic_accuracy(model, data.where(F.col("side") == "test"))


def scoring_features(spark: SparkSession, base: str) -> DataFrame:
    return rd.parse_scoring_lines(read_table(spark, base, "score_lines"))


def label_classes(spark: SparkSession, base: str) -> DataFrame:
    return rd.onehot_classes(read_table(spark, base, "score_labels"))


def stored_layers(spark: SparkSession, base: str, model: str) -> list[tuple[list[list[float]], list[float]]]:
    """Weights and biases of each layer of a model kept in ``model_weights``. A
    model is a few hundred numbers and travels to the workers with the query."""
    rows = read_table(spark, base, "model_weights").where(F.col("model") == model).collect()
    layers = []
    for layer in sorted({r["layer"] for r in rows}):
        found = {(r["unit"], r["input"]): r["weight"] for r in rows if r["layer"] == layer}
        units = range(max(unit for unit, _ in found) + 1)
        inputs = range(len(layers[-1][1]) if layers else rd.N_FEATURES)
        layers.append(([[found.get((u, i), 0.0) for i in inputs] for u in units], [found.get((u, -1), 0.0) for u in units]))
    return layers


def linear_classes(spark: SparkSession, base: str, weights=None, bias=None) -> DataFrame:
    """(sample_id, cls) by a linear model, the stored six-class one unless given."""
    if weights is None or bias is None:
        ((weights, bias),) = stored_layers(spark, base, "linear-six")
    scores = rd.linear_scores(F.col("features"), weights, bias)
    return scoring_features(spark, base).select("sample_id", first_argmax(scores).alias("cls"))


def _written(predictions: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a predictions table and read it back."""
    path = path or f"{new_work_dir(predictions.sparkSession, name)}/predictions"
    predictions.write.parquet(path)
    return predictions.sparkSession.read.parquet(path)


def batch_inference_predictions(spark: SparkSession, base: str, weights=None, bias=None, out_path: str | None = None) -> DataFrame:
    """Predicted class per sample: first maximum of W x + b."""
    return _written(linear_classes(spark, base, weights, bias), "batch_predictions", out_path)


def batch_scoring_accuracy(spark: SparkSession, base: str, weights=None, bias=None) -> DataFrame:
    predicted = linear_classes(spark, base, weights, bias).withColumnRenamed("cls", "pred")
    return rd.accuracy(predicted.join(label_classes(spark, base), "sample_id"), "pred", "cls")


def fault_class_report(spark: SparkSession, base: str) -> DataFrame:
    """Samples, predictions and hits of every class, with precision and recall."""
    predicted = linear_classes(spark, base).withColumnRenamed("cls", "pred")
    pairs = predicted.join(label_classes(spark, base), "sample_id").groupBy("pred", "cls").agg(F.count(F.lit(1)).alias("n"))
    classes = spark.range(6).select(F.col("id").cast("int").alias("of"))
    actual, guessed = F.col("cls") == F.col("of"), F.col("pred") == F.col("of")
    counts = classes.join(pairs, actual | guessed, "left").groupBy("of").agg(
        *[F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias(name) for name, hit in (("actual", actual), ("predicted", guessed), ("correct", actual & guessed))]
    )
    return counts.select(
        F.col("of").alias("cls"),
        rd.class_message(F.col("of")).alias("message"),
        "actual",
        "predicted",
        "correct",
        F.try_divide("correct", "predicted").alias("precision"),
        F.try_divide("correct", "actual").alias("recall"),
    )


def saved_model_inference_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Class per sample by the stored neural model, whose hidden units pass on
    what is positive of their sum. The model is saved as a bundle and scored from there."""
    *hidden, last = stored_layers(spark, base, "fault-net")
    layers = [(np.array(weights), np.array(bias), "positive part") for weights, bias in hidden]
    layers.append((np.array(last[0]), np.array(last[1]), "none"))
    bundle = save_bundle(spark, layers, f"{new_work_dir(spark, 'fault_net')}/bundle")
    return _written(score_with_bundle(scoring_features(spark, base), bundle).select("sample_id", "cls"), "neural_predictions")


def decode_label_classes(spark: SparkSession, base: str) -> DataFrame:
    return label_classes(spark, base)


def fault_label_report(spark: SparkSession, base: str) -> DataFrame:
    classes = label_classes(spark, base)
    return classes.groupBy("cls").agg(F.count(F.lit(1)).alias("rows")).select(
        "cls", rd.class_message(F.col("cls")).alias("message"), "rows"
    )


def saved_model_inference(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Score every valid reading with a neural-network bundle loaded once per
    worker. Without ``bundle_path`` a bundle is first trained (a multilayer
    perceptron on the readings that have a true class) and saved to the
    shared work folder; predictions are written and read back."""
    feats = scoring_features(spark, base)
    if bundle_path is None:
        bundle_path = f"{new_work_dir(spark, 'mlp_bundle')}/bundle"
        fit_mlp_bundle(feats, label_classes(spark, base), bundle_path)
    return _written(score_with_bundle(feats, bundle_path).select("sample_id", "cls"), "bundle_predictions")

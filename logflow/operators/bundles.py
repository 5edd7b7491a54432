"""Scoring with a saved neural network, on workers of any machine.

A bundle is a small Parquet table in the cluster's shared storage with one row for each
unit of a feed-forward network: its ``weights`` by input, its ``bias`` and the
``activation`` of its layer. Spark reads it and broadcasts the network, so workers
open no files. Rows then go through NumPy in Arrow batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

ACTIVATIONS = {
    "none": lambda z: z,
    "positive part": lambda z: np.maximum(z, 0.0),
    "sigmoid": lambda z: 1.0 / (1.0 + np.exp(-np.clip(z, -500.0, 500.0))),
}
SCHEMA = "layer int, unit int, weights array<double>, bias double, activation string"

# Weights (units x inputs), biases, and what is applied to the sums.
Layer = tuple[np.ndarray, np.ndarray, str]


def save_bundle(spark: SparkSession, layers: list[Layer], path: str) -> str:
    """Write a network to a new folder."""
    rows = [
        (i, unit, [float(w) for w in weights[unit]], float(bias[unit]), activation)
        for i, (weights, bias, activation) in enumerate(layers)
        for unit in range(len(bias))
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    return path


def load_bundle(spark: SparkSession, path: str) -> list[Layer]:
    layers = {}
    for row in spark.read.schema(SCHEMA).parquet(path).orderBy("layer", "unit").collect():
        layers.setdefault(row["layer"], []).append(row)
    return [(np.array([u["weights"] for u in units]), np.array([u["bias"] for u in units]), units[0]["activation"]) for units in layers.values()]


def perceptron_layers(model, mean: list[float], std: list[float]) -> list[Layer]:
    """The layers of a fitted ``MultilayerPerceptronClassificationModel``, with the scaling of
    its features made part of the first.

    Spark stores each layer as a column-major (out x in) weight matrix
    followed by ``out`` biases. The last layer's softmax does not change which class is first."""
    flat, sizes, layers, at = model.weights.toArray(), list(model.getLayers()), [], 0
    for inputs, units in zip(sizes[:-1], sizes[1:]):
        weights = flat[at : at + inputs * units].reshape((units, inputs), order="F")
        at += inputs * units
        layers.append((weights, flat[at : at + units], "sigmoid"))
        at += units
    weights, bias, _ = layers[0]
    scaled = weights / np.asarray(std, float)
    layers[0] = scaled, bias - scaled @ np.asarray(mean, float), "sigmoid"
    layers[-1] = *layers[-1][:2], "none"
    return layers


def network_outputs(layers: list[Layer], values: np.ndarray) -> np.ndarray:
    for weights, bias, activation in layers:
        # Inputs are added in order, so that units with equal weights have equal sums.
        sums = np.zeros((len(values), len(bias)))
        for j in range(weights.shape[1]):
            sums += values[:, j, None] * weights[:, j]
        values = ACTIVATIONS[activation](sums + bias)
    return values


def score_with_bundle(features: DataFrame, path: str, col: str = "features", batch_size: int = 4096) -> DataFrame:
    """Add ``cls``, the unit of the last layer with the greatest value (the first on a tie)."""
    from pyspark.ml.functions import predict_batch_udf

    layers = load_bundle(features.sparkSession, path)
    sent = features.sparkSession.sparkContext.broadcast(layers)

    def make_predict_fn():
        network = sent.value
        return lambda rows: np.argmax(network_outputs(network, rows.astype(np.float64)), axis=1).astype(np.int32)

    width = layers[0][0].shape[1]
    classify = predict_batch_udf(make_predict_fn, return_type=IntegerType(), batch_size=batch_size, input_tensor_shapes=[[width]])
    return features.withColumn("cls", classify(F.col(col)))


def fit_mlp_bundle(features: DataFrame, classes: DataFrame, path: str, hidden: int = 16, seed: int = 0, max_iter: int = 200) -> str:
    """Train a multilayer perceptron on standardised features (joined to true
    classes by ``sample_id``) and save it as a bundle that takes raw features."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import array_to_vector

    data = features.join(classes, "sample_id")
    n = len(data.select("features").first()[0])
    stats = data.agg(
        *[F.avg(F.get("features", j)).alias(f"m{j}") for j in range(n)],
        *[F.stddev_pop(F.get("features", j)).alias(f"s{j}") for j in range(n)],
        F.max("cls").alias("k"),
    ).first()
    mean = [float(stats[f"m{j}"]) for j in range(n)]
    std = [float(stats[f"s{j}"]) or 1.0 for j in range(n)]
    n_classes = int(stats["k"]) + 1
    scaled = F.transform("features", lambda x, j: (x - F.get(F.array(*[F.lit(m) for m in mean]), j)) / F.get(F.array(*[F.lit(s) for s in std]), j))
    train = data.select(array_to_vector(scaled).alias("v"), F.col("cls").cast("double").alias("label"))
    mlp = MultilayerPerceptronClassifier(featuresCol="v", labelCol="label", layers=[n, hidden, n_classes], seed=seed, maxIter=max_iter)
    return save_bundle(features.sparkSession, perceptron_layers(mlp.fit(train), mean, std), path)

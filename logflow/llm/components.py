"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.staging import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its neighbours above it to the least node it knows, itself included."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands itself and its neighbours below it to the least of those."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (high, low): the least node it is connected to.

    Union by least root in two kinds of steps, which together shorten every path
    and never add links. Each round is stored, so lineage stays short and a lost
    executor costs one round at most. It ends when every node links to its root only.
    """
    links = stored(links.where("high > low").select("high", "low").distinct(), "links")
    while True:
        several = links.groupBy("high").count().where("count > 1")
        inner = links.join(links.select(F.col("high").alias("low")), "low", "left_semi")
        if several.isEmpty() and inner.isEmpty():
            break
        links = stored(_small_star(_large_star(links)), "links")
    return links.toDF("node", "root").union(links.select("low", "low").distinct())

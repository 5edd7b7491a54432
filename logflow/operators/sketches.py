"""Frequent items in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(words: DataFrame, top: int, tracked: int = 16_384) -> DataFrame:
    """Up to ``top`` (word, estimate) rows from mergeable summaries of at most
    ``tracked`` words. For N words each estimate is within 3.5 N / ``tracked``
    of the true count, and exact while no summary has overflowed."""
    found = words.agg(F.expr(f"approx_top_k(word, {int(top)}, {int(tracked)})").alias("found"))
    return found.select(F.inline("found")).toDF("word", "estimate")

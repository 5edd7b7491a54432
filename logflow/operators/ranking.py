"""Top-k per group.

``row_number`` over a per-group window with a ``<= n`` filter is planned by
Spark as a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most ``n`` rows per group: a group as large as a third of the data
never reaches one task whole. Ties are broken by explicit keys so ranks are
deterministic and gap-free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top-n. ``orderBy().limit()`` plans as ``TakeOrderedAndProject``:
    each partition keeps its own n best, and only those meet in one task."""
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))

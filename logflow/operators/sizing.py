"""Size-checked broadcasting.

A side is broadcast only after a bounded count proves it small: the count
stops at ``max_rows + 1`` so checking a large side costs no more than reading
that many rows. Past the bound the join is left to the planner (sort-merge with
adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. Rows on these paths are a few dozen bytes,
# so this keeps a broadcast well under Spark's 8 GB hard limit and typically
# under a few hundred MB per executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df

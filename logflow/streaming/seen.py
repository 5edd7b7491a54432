"""Which log positions were already seen, kept as ranges of offsets.

A message log numbers its messages without gaps, so what a stream has read of a
partition is almost always one range. The state of a stream holds these ranges, not one
entry for every message: it stays small however long the stream runs, and a copy is
recognised however late it comes.

A partition is cut into stretches of offsets, each with a state of its own, so that a
large batch of one partition is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logflow.functions.access import POSITION

STRETCH = 2**18  # offsets
STATE = "first array<long>, last array<long>"


def merged_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of whole numbers, both ends included, with touching and overlapping ones joined."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    opens = np.append(True, first[1:] > reach[:-1] + 1)[: len(first)]
    return first[opens], reach[np.append(opens[1:], True)[: len(first)]]


def inside(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each value lies in one of the ranges, which are sorted."""
    at = np.searchsorted(first, values, side="right")
    return values <= np.append(np.iinfo(np.int64).min, last)[at]


def _unseen(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        offsets = rows["msg_offset"].to_numpy(np.int64)
        new = ~inside(offsets, first, last) & ~rows["msg_offset"].duplicated().to_numpy()
        first, last = merged_ranges(np.append(first, offsets[new]), np.append(last, offsets[new]))
        yield rows[new].drop(columns="stretch")
    state.update((first.tolist(), last.tolist()))


def _carried(name: str, kind: str) -> tuple[Column, Column, str]:
    """How a column goes to Python and back, and its type there: as text, which keeps nulls and all digits."""
    column = F.col(name)
    if name in POSITION or kind in ("string", "binary"):
        return column, column, kind
    if kind == "timestamp":
        return F.unix_micros(column).cast("string").alias(name), F.timestamp_micros(column.cast("long")).alias(name), "string"
    return column.cast("string").alias(name), column.cast(kind).alias(name), "string"


def first_deliveries(messages: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The rows of a stream whose position has not been seen before, in this or any earlier batch."""
    there, back, kinds = zip(*[_carried(name, kind) for name, kind in messages.dtypes])
    keyed = messages.select(*there, F.floor(F.col("msg_offset") / stretch).alias("stretch"))
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(messages.columns, kinds))
    new = keyed.groupBy(*POSITION[:2], "stretch").applyInPandasWithState(_unseen, schema, STATE, "append", GroupStateTimeout.NoTimeout)
    return new.select(*back)

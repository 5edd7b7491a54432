"""Stream state with an update rule of the caller's own.

The rule takes what is known of a key (``None`` at first) and some of its new rows, and
returns what is known then. State outlives restarts with the stream's checkpoint, and every
batch stores the keys that it changed, so the newest value of each key is always at hand.
A rule should not care how its rows are cut into parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from logflow.streaming import sinks
from logflow.streaming.runner import for_each_batch

Rule = Callable[[tuple | None, pd.DataFrame], tuple]


def fold_by_key(rows: DataFrame, keys: list[str], state: str, rule: Rule, out: str, checkpoint: str, interval: str | None = None):
    """Keep ``rule`` applied to the rows of every combination of ``keys``, nulls included.

    ``state`` is the schema of what the rule returns; :func:`read_folded` reads it."""
    values = StructType.fromDDL(state).names

    def fold(key: tuple, batches: Iterator[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
        known = kept.get if kept.exists else None
        for batch in batches:
            known = rule(known, batch)
        kept.update(known)
        yield pd.DataFrame({"key": [key[0]], **{name: [value] for name, value in zip(values, known)}})

    keyed = rows.select(F.to_json(F.struct(*keys)).alias("key"), *[c for c in rows.columns if c not in keys])
    folded = keyed.groupBy("key").applyInPandasWithState(fold, f"key string, {state}", state, "update", GroupStateTimeout.NoTimeout)
    return for_each_batch(folded, lambda df, batch_id: sinks.write_batch(df, out, batch_id), checkpoint, mode="update", interval=interval)


def read_folded(spark: SparkSession, out: str, keys: str) -> DataFrame:
    """The newest state of every key; ``keys`` is the schema of the key columns."""
    batches = sinks.read_batches(spark, out)
    values = [c for c in batches.columns if c not in ("key", "batch_id")]
    latest = sinks.keyed_latest(batches, ["key"], values)
    return latest.select(F.from_json("key", StructType.fromDDL(keys)).alias("key"), *values).select("key.*", *values)

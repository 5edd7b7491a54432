"""Offset-managed consumption without relying on a streaming checkpoint.

A consumer group's stored positions decide where each partition starts; after
every non-empty batch the group's new next offsets are stored, keyed by
(topic, groupid, partitions). Positions are kept as per-batch folders, so
storing is idempotent; the current positions are the latest per key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.access import POSITION
from logflow.operators import offsets as off
from logflow.operators import usage
from logflow.streaming import sinks
from logflow.streaming.access_jobs import distinct_positions
from logflow.streaming.runner import for_each_batch

# How a Kafka source is told to start at a partition's first kept offset.
EARLIEST = -2


def current_positions(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """Stored positions updated by every batch written to ``out/offsets``."""
    try:
        written = sinks.read_batches(spark, f"{out}/offsets")
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return stored
        raise
    return off.upsert_positions(stored, written)


def managed_hourly_usage(messages: DataFrame, stored: DataFrame, group: str, out: str, checkpoint: str):
    """Sum user time per hour over messages the group has not read, storing
    the group's next offsets after each non-empty batch.

    Batch numbers start anew with every checkpoint, so each checkpoint writes
    below a ``run`` folder of its own and never replaces what another one stored.
    The offsets are written last and are the batch's commit record: sums without them
    do not count, so a batch that breaks off is read again in full.
    """
    spark = messages.sparkSession
    start = current_positions(spark, stored, out)
    fresh = distinct_positions(off.unread(messages.select(*POSITION, "msg_value"), start, group))
    run = "r" + hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        positions = df.persist()
        try:
            valid = usage.valid_positions(positions, fields=["ts", "duration_ms", "user_name"])
            hourly = usage.user_time(valid, "hour").withColumnRenamed("period", "hour")
            sinks.write_batch(hourly, f"{out}/counters/run={run}", batch_id)
            sinks.write_batch(off.next_positions(positions, group), f"{out}/offsets/run={run}", batch_id)
        finally:
            positions.unpersist()

    return for_each_batch(fresh, batch, checkpoint)


def read_hourly_usage(spark: SparkSession, out: str) -> DataFrame:
    """Sums of all batches whose offsets are stored too."""
    committed = sinks.read_batches(spark, f"{out}/offsets").select("run", "batch_id").distinct()
    counted = sinks.read_batches(spark, f"{out}/counters").join(committed, ["run", "batch_id"], "left_semi")
    return sinks.counter_totals(counted, ["hour", "user_name"], "duration_ms")


def kafka_start_offsets(positions: DataFrame, group: str, topics: dict[str, int]) -> str:
    """``startingOffsets`` JSON for a group's stored positions (one row per
    partition reaches the driver). ``topics`` gives the number of partitions of
    each topic: the source wants all of them listed, and those without a stored
    row start at the earliest offset."""
    from logflow.sources.messages import starting_offsets_json

    rows = positions.where((F.col("groupid") == group) & F.col("topic").isin(list(topics))).select(
        "topic", "partitions", "next_offset"
    ).collect()
    known = {(r["topic"], r["partitions"]): r["next_offset"] for r in rows}
    every = [(topic, partition) for topic, count in topics.items() for partition in range(count)]
    return starting_offsets_json([(*at, known.get(at, EARLIEST)) for at in every])

"""Message-log sources in the shape the access jobs take:
``topic, partition_id, msg_offset, log_time, msg_key, msg_value``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the message-log shape."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def starting_offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, next offset)."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)


def kafka_messages(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to topics (needs the Kafka connector on the classpath).
    ``starting`` is ``earliest``, ``latest`` or a JSON of explicit offsets
    (see :func:`starting_offsets_json`)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_kafka_rows(reader.load())


def decode_messages(messages: DataFrame) -> DataFrame:
    """A binary message stream as a line stream."""
    return messages.select("*", F.col("msg_value").cast("string").alias("line"))

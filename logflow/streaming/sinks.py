"""Replay-safe sinks for ``foreachBatch`` and the file sink.

Every batch writes only below its own ``batch_id=N`` folder with overwrite,
so a batch that is run again after a failure replaces its earlier output:
totals computed from the folders never count a batch twice. Batch ids belong
to one checkpoint; a new checkpoint needs a new output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.sums import whole_sum


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite this batch's own folder (idempotent on replay)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All batch folders as one table with a ``batch_id`` column."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(root)


def counter_totals(batches: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Counters are the sums of per-batch deltas; null if the sum or a delta did not fit 64 bits."""
    return batches.groupBy(*keys).agg(F.when(F.every(F.col(value).isNotNull()), whole_sum(F.col(value))).alias(value))


def keyed_latest(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's value from the latest batch that wrote it."""
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def text_batch_sink(root: str, render):
    """Each batch's rows rendered to text lines, one folder per batch."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(render(df), root, batch_id, fmt="text")

    return sink


def kafka_frame(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Rows as Kafka records: UTF-8 key, JSON value of ``value_cols``."""
    return df.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*value_cols)).cast("binary").alias("value"),
    )


def kafka_sink(servers: str, topic: str):
    """Publish a Kafka-framed batch (needs the Kafka connector on the
    classpath)."""

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()

    return sink


def topic_log_sink(root: str):
    """A file-backed topic for Kafka-framed batches: each batch's records are
    kept under its own folder, in publish order by batch id."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return sink


def latest_per_key(records: DataFrame) -> DataFrame:
    """Latest published record per key of a file-backed topic."""
    return records.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def console_sink(num_rows: int = 20, truncate: bool = True):
    """Print each batch."""

    def sink(df: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        df.show(num_rows, truncate)

    return sink

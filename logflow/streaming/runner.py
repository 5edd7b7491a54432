"""Start a streaming write: drain what is available and stop, or keep running."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
CHECKPOINT_CHECKSUMS = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def run_available(writer: DataStreamWriter, timeout_s: float | None = None, interval: str | None = None):
    """Run ``writer`` with an available-now trigger (every input present at
    start, in as many batches as the source's limits give) and wait for it.

    With an ``interval`` the query starts a batch that often and keeps running;
    the caller stops it."""
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def for_each_batch(stream: DataFrame, fn, checkpoint: str, mode: str = "append", name: str | None = None, interval: str | None = None):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    return run_available(writer, interval=interval)


@contextmanager
def light_local_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams that start meanwhile spend less time on a checkpoint that lies on a local or mounted disk.

    There Spark by default starts a process of the operating system for each file it renames, and
    keeps a checksum of its own beside Hadoop's. With many small batches that is much of the time.
    Other storage, and a session that names its own way of writing checkpoints, stay as they are."""
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark._jsc.hadoopConfiguration()).getScheme() == "file"
    if not local or spark.version < "4.1" or spark.conf.get(CHECKPOINT_FILES, None):
        yield
        return
    checksums = spark.conf.get(CHECKPOINT_CHECKSUMS)
    spark.conf.set(CHECKPOINT_FILES, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    spark.conf.set(CHECKPOINT_CHECKSUMS, "false")
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES)
        spark.conf.set(CHECKPOINT_CHECKSUMS, checksums)

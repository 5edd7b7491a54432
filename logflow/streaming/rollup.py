"""Counter outputs of many batches, merged without a moment of wrong totals.

A store holds one output per segment (a batch, or a day of batches) below
``segments``, merged outputs below ``merged``, and in ``rolled`` which merged output
counts and up to which segment. Readers follow the newest row of ``rolled``. A
roll-up first writes its merged output in full and then adds one such row, so a
reader sees the old outputs or the merged one and never both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.streaming.sinks import counter_totals

MERGED = "merged"


def create_store(segments: DataFrame, root: str) -> None:
    """Write counters with a ``segment`` column, one folder for each segment."""
    segments.repartition("segment").write.partitionBy("segment").parquet(f"{root}/segments")
    segments.sparkSession.createDataFrame([("", "")], "upto string, folder string").write.parquet(f"{root}/rolled")


def _newest(spark: SparkSession, root: str) -> tuple[str, str]:
    row = spark.read.parquet(f"{root}/rolled").agg(F.max(F.struct("upto", "folder")).alias("r")).first()["r"]
    return row["upto"], row["folder"]


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All counters that count, with the ``segment`` they are in."""
    upto, folder = _newest(spark, root)
    single = spark.read.parquet(f"{root}/segments").withColumn("segment", F.col("segment").cast("string")).where(F.col("segment") >= upto)
    if not folder:
        return single
    return spark.read.parquet(f"{root}/merged/{folder}").unionByName(single)


def roll_up(spark: SparkSession, root: str, keys: list[str], value: str, upto: str) -> None:
    """Merge the outputs of all segments before ``upto`` into one."""
    if upto <= _newest(spark, root)[0]:
        return
    folder = uuid.uuid4().hex
    old = read_store(spark, root).where((F.col("segment") == MERGED) | (F.col("segment") < upto))
    merged = counter_totals(old, keys, value).withColumn("segment", F.lit(MERGED))
    merged.write.parquet(f"{root}/merged/{folder}")
    spark.createDataFrame([(upto, folder)], "upto string, folder string").coalesce(1).write.mode("append").parquet(f"{root}/rolled")

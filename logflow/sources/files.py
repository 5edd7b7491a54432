"""Watched folders, CSV and JSON drops, sockets and message logs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``)."""
    return spark.read.text(path)


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of files as they arrive in ``folder``: (path, modified, line). Each file is
    read once, whole, in modification-time order; with one file per trigger a
    file is one batch. Files must be complete when they appear (write then
    move into the folder)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("line")
    )


def stream_csv(spark: SparkSession, folder: str, schema: StructType | str, sep: str = ",", max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of header-less CSV files as a stream with a declared schema.
    Surplus fields are dropped, padding is kept, a field that does not fit its
    type is null (the rest of the row is kept). Partition folders such as
    ``year=2026`` become columns."""
    reader = spark.readStream.schema(schema).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines files (one object per line)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_concatenated_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files of concatenated (possibly pretty-printed) JSON objects: each file
    is read whole and split into complete objects."""
    from logflow.operators.staff import json_objects

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(path, text) for path, body in zip(batch["path"], batch["body"]) for text in json_objects(body)]
            yield pd.DataFrame(rows, columns=["path", "obj"])

    docs = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    objs = docs.mapInPandas(split, "path string, obj string")
    return objs.select("path", F.from_json("obj", schema).alias("o")).select("path", "o.*")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (not replayable; for demos and tests only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load().select(
        F.col("value").alias("line")
    )

"""Streaming jobs over dropped employee files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.streaming.keyed_state import fold_by_key, read_folded

LEADERS = "salary array<int>, id array<int>, name array<string>"


def top_paid_by_city(staff: DataFrame, out: str, checkpoint: str, n: int = 3, interval: str | None = None):
    """Keep the ``n`` best-paid employees of every year and city current.

    The state of a city is its leaders only: a row that they beat once can never come back,
    so the result does not depend on how the files are cut into batches."""

    def leaders(known: tuple | None, rows: pd.DataFrame) -> tuple:
        new = zip(rows["salary"].tolist(), rows["id"].tolist(), [None if pd.isna(name) else name for name in rows["name"]])
        every = {*zip(*known or ([], [], [])), *new}
        first = sorted(every, key=lambda row: (-row[0], row[1], row[2] is not None, row[2] or ""))[:n]
        return tuple(map(list, zip(*first)))

    paid = staff.where(F.col("id").isNotNull() & F.col("salary").isNotNull()).select("year", "city", "id", "name", "salary")
    return fold_by_key(paid, ["year", "city"], LEADERS, leaders, out, checkpoint, interval)


def read_top_paid(spark: SparkSession, out: str) -> DataFrame:
    """``year, city, rank, id, name, salary`` of the current leaders."""
    folded = read_folded(spark, out, "year int, city string")
    ranked = folded.select("year", "city", F.posexplode(F.arrays_zip("id", "name", "salary")).alias("at", "row"))
    return ranked.select("year", "city", (F.col("at") + 1).alias("rank"), "row.id", "row.name", "row.salary")

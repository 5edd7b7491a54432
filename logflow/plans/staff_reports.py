"""Jobs over employee CSV drops (``staff_lines``) and JSON pay documents
(``pay_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import staff as st
from logflow.sources.tables import read_table


def staff_rows(spark: SparkSession, base: str) -> DataFrame:
    return st.parse_staff_lines(read_table(spark, base, "staff_lines"))


def staff_top_three(spark: SparkSession, base: str, year: int = 2026, n: int = 3) -> DataFrame:
    return st.best_paid(staff_rows(spark, base).where(F.col("year") == year), n)


def staff_sorted_counts(spark: SparkSession, base: str) -> DataFrame:
    return st.sorted_name_counts(staff_rows(spark, base))


def salary_band_json(spark: SparkSession, base: str, lo: float = 3000, hi: float = 4000, closed: str = "right") -> DataFrame:
    objects = st.salary_objects(read_table(spark, base, "pay_docs"))
    return st.salary_band(objects, lo, hi, closed)

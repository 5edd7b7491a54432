"""Jobs over the counter store dump (``usage_cells``) and its change log
(``cell_edits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.operators import cells as c
from logflow.session import new_work_dir
from logflow.sources import bucketed
from logflow.sources.tables import read_table


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "usage_cells")


def _edits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_edits")


def cell_store_apply_edits(spark: SparkSession, base: str) -> DataFrame:
    """Load the dump into a table in buckets by row, and apply the change log to the
    buckets that it touches."""
    table = f"{new_work_dir(spark, 'cell_store')}/usage_cells"
    bucketed.create(_cells(spark, base).select(*c.CELL_COLUMNS), table, c.ROW)
    bucketed.change(table, _edits(spark, base), c.ROW, c.apply_edits)
    return bucketed.read(spark, table)


def cell_upsert(spark: SparkSession, base: str) -> DataFrame:
    return c.upsert_cells(_cells(spark, base), _edits(spark, base))


def cell_update_existing(spark: SparkSession, base: str) -> DataFrame:
    return c.update_existing_cells(_cells(spark, base), _edits(spark, base))


def cell_delete(spark: SparkSession, base: str) -> DataFrame:
    return c.delete_cells(_cells(spark, base), _edits(spark, base))


def cell_range_scan(
    spark: SparkSession,
    base: str,
    table_name: str = "access-log-hour",
    start: str | None = "2026-10-10",
    stop: str | None = "2026-10-11",
    family: str | None = None,
    qualifier: str | None = None,
) -> DataFrame:
    return c.scan_cells(_cells(spark, base), table_name, start, stop, family, qualifier)


def hourly_usage_report(spark: SparkSession, base: str) -> DataFrame:
    return c.hourly_counter_report(_cells(spark, base))


def counter_store_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Users whose stored daily time is not the sum of their stored hourly times."""
    return c.unequal_totals(_cells(spark, base))

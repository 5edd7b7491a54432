"""Maintenance of a wide-column cell table.

A cell is (table_name, row_key, family, qualifier) with a ``cell_value`` and
``cell_ts``. Changes arrive as a log of puts and deletes ordered by
``edit_id``. Instead of single-cell client calls, a whole change log is applied
to a whole table with joins; the result is a new table version to write to a
new path (Parquet tables are never edited in place).

Every edit table is first reduced to one row per key (the latest edit), so
joins never fan out and a key edited many times costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.codec import be_int64, int64_be
from logflow.functions.sums import exact_sum

CELL = ["table_name", "row_key", "family", "qualifier"]
ROW = ["table_name", "row_key"]
FAMILY = ["table_name", "row_key", "family"]
CELL_COLUMNS = CELL + ["cell_value", "cell_ts"]


def latest_puts(edits: DataFrame) -> DataFrame:
    """Latest put per cell by ``edit_id`` (cell_ts does not decide)."""
    puts = edits.where((F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    return puts.groupBy(*CELL).agg(
        F.max_by(F.struct("cell_value", "cell_ts"), "edit_id").alias("_put"), F.max("edit_id").alias("_put_id")
    ).select(*CELL, F.col("_put.cell_value").alias("cell_value"), F.col("_put.cell_ts").alias("cell_ts"), "_put_id")


def _deletes(edits: DataFrame) -> DataFrame:
    return edits.where(F.col("op") == "delete")


def latest_deletes(edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest delete id per cell, per (row, family) and per row."""
    d = _deletes(edits)
    cell = d.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull()).groupBy(*CELL).agg(
        F.max("edit_id").alias("_del_cell")
    )
    fam = d.where(F.col("family").isNotNull() & F.col("qualifier").isNull()).groupBy(*FAMILY).agg(
        F.max("edit_id").alias("_del_family")
    )
    row = d.where(F.col("family").isNull()).groupBy(*ROW).agg(F.max("edit_id").alias("_del_row"))
    return cell, fam, row


def upsert_cells(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply puts only: replace existing cells, insert new ones, keep the rest."""
    puts = latest_puts(edits).drop("_put_id")
    kept = cells.select(*CELL_COLUMNS).join(puts.select(*CELL), CELL, "left_anti")
    return kept.unionByName(puts)


def update_existing_cells(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply puts to existing cells only; never insert."""
    puts = latest_puts(edits).select(*CELL, F.col("cell_value").alias("_v"), F.col("cell_ts").alias("_t"), "_put_id")
    joined = cells.select(*CELL_COLUMNS).join(puts, CELL, "left")
    has = F.col("_put_id").isNotNull()
    return joined.select(
        *CELL,
        F.when(has, F.col("_v")).otherwise(F.col("cell_value")).alias("cell_value"),
        F.when(has, F.col("_t")).otherwise(F.col("cell_ts")).alias("cell_ts"),
    )


def delete_cells(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply deletes only (order does not matter): a cell, a family of a row,
    or a whole row."""
    cell, fam, row = latest_deletes(edits)
    out = cells.select(*CELL_COLUMNS)
    out = out.join(cell.select(*CELL), CELL, "left_anti")
    out = out.join(fam.select(*FAMILY), FAMILY, "left_anti")
    return out.join(row.select(*ROW), ROW, "left_anti")


def apply_edits(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply puts and deletes in ``edit_id`` order.

    For every cell the latest event that touches it decides: a put after all
    deletes that cover it sets the value (recreating a deleted cell); a later
    covering delete removes it; with no event the stored cell stays.
    """
    puts = latest_puts(edits)
    cell_del, fam_del, row_del = latest_deletes(edits)
    base = cells.select(*CELL_COLUMNS, F.lit(True).alias("_stored"))
    both = base.join(
        puts.select(*CELL, F.col("cell_value").alias("_v"), F.col("cell_ts").alias("_t"), "_put_id"), CELL, "full"
    )
    both = both.join(cell_del, CELL, "left").join(fam_del, FAMILY, "left").join(row_del, ROW, "left")
    del_id = F.greatest("_del_cell", "_del_family", "_del_row")
    put_wins = F.col("_put_id").isNotNull() & (del_id.isNull() | (F.col("_put_id") > del_id))
    keep_stored = F.col("_stored").isNotNull() & F.col("_put_id").isNull() & del_id.isNull()
    return both.where(put_wins | keep_stored).select(
        *CELL,
        F.when(put_wins, F.col("_v")).otherwise(F.col("cell_value")).alias("cell_value"),
        F.when(put_wins, F.col("_t")).otherwise(F.col("cell_ts")).alias("cell_ts"),
    )


def _sum_after(added) -> F.Column:
    """The counter with ``added``; null where the cell holds no counter or the sum does not fit one."""
    return F.try_add(F.when(F.col("_stored").isNull(), F.lit(0)).otherwise(be_int64(F.col("cell_value"))), added)


def add_to_counters(cells: DataFrame, sums: DataFrame) -> DataFrame:
    """Add ``added`` of every row of ``sums`` (one per cell, with its ``added_ts``)
    to its 8-byte counter; an absent cell starts at 0. A cell that cannot take
    its sum stays as it is."""
    both = cells.select(*CELL_COLUMNS, F.lit(True).alias("_stored")).join(sums, CELL, "full")
    total = _sum_after(F.col("added"))
    return both.where(F.col("_stored") | total.isNotNull()).select(
        *CELL,
        F.when(total.isNotNull(), int64_be(total)).otherwise(F.col("cell_value")).alias("cell_value"),
        F.when(total.isNotNull(), F.col("added_ts")).otherwise(F.col("cell_ts")).alias("cell_ts"),
    )


def not_addable(cells: DataFrame, sums: DataFrame) -> DataFrame:
    """The rows of ``sums`` that their cells cannot take."""
    stored = cells.select(*CELL, "cell_value", F.lit(True).alias("_stored"))
    return sums.join(stored, CELL, "left").where(_sum_after(F.col("added")).isNull()).select(*sums.columns)


def scan_cells(
    cells: DataFrame,
    table_name: str,
    start: str | None = None,
    stop: str | None = None,
    family: str | None = None,
    qualifier: str | None = None,
) -> DataFrame:
    """Cells of one table with ``start <= row_key < stop`` in byte order (how
    Spark compares strings). A qualifier narrows only together with a family.
    All predicates are simple comparisons, so they reach the Parquet scan."""
    out = cells.where(F.col("table_name") == table_name)
    if start is not None:
        out = out.where(F.col("row_key") >= start)
    if stop is not None:
        out = out.where(F.col("row_key") < stop)
    if family is not None:
        out = out.where(F.col("family") == family)
        if qualifier is not None:
            out = out.where(F.col("qualifier") == qualifier)
    return out.select("row_key", "family", "qualifier", "cell_value", "cell_ts")


HOUR_KEY = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})[-_](.+)\z"


def hourly_counter_report(cells: DataFrame) -> DataFrame:
    """Split hourly counter row keys ``yyyy-MM-dd-HH`` + ``-``/``_`` + user into
    (hour ``yyyyMMddHH``, user, total); the total is the 8-byte counter."""
    from logflow.functions.codec import be_int64

    hour_cells = cells.where(
        (F.col("table_name") == "access-log-hour") & (F.col("family") == "feature") & (F.col("qualifier") == "time")
    ).where(F.col("row_key").rlike(HOUR_KEY))
    return hour_cells.select(
        "row_key",
        F.regexp_replace(F.regexp_extract("row_key", HOUR_KEY, 1), "-", "").alias("hour"),
        F.regexp_extract("row_key", HOUR_KEY, 2).alias("user_name"),
        be_int64(F.col("cell_value")).alias("num"),
    )


def unequal_totals(cells: DataFrame) -> DataFrame:
    """(day, user_name, hour_total, day_total) where the two totals differ.
    Both tables are read in one pass and meet in one aggregate."""
    key, hour_form, day_form = F.col("row_key"), r"(?s)^\d{4}-\d\d-\d\d-\d\d[-_].+\z", r"(?s)^\d{8}-.+\z"
    hourly = (F.col("table_name") == "access-log-hour") & key.rlike(hour_form)
    daily = (F.col("table_name") == "access-log-day") & key.rlike(day_form)
    ms = be_int64(F.col("cell_value"))
    times = cells.where((F.col("family") == "feature") & (F.col("qualifier") == "time") & ms.isNotNull() & (hourly | daily))
    day = F.when(hourly, F.replace(F.substring(key, 1, 10), F.lit("-"), F.lit(""))).otherwise(F.substring(key, 1, 8))
    user = F.when(hourly, F.substring(key, 15, 2**31 - 1)).otherwise(F.substring(key, 10, 2**31 - 1))
    totals = times.groupBy(day.alias("day"), user.alias("user_name")).agg(
        exact_sum(F.when(hourly, ms)).alias("hour_total"), exact_sum(F.when(daily, ms)).alias("day_total")
    )
    unequal = totals.where(~F.col("hour_total").eqNullSafe(F.col("day_total")))
    return unequal.select("day", "user_name", *[F.col(c).try_cast("bigint").alias(c) for c in ("hour_total", "day_total")])

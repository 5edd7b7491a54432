"""Aggregations over the parsed access log.

Every function takes a frame of *valid, position-distinct* access rows (see
:func:`valid_positions`) and returns a small aggregate. Aggregates are plain
``groupBy`` so Spark combines map-side before the shuffle: a user or province
holding a third of all rows costs one partial row per map task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.access import POSITION, valid_access
from logflow.functions.sums import exact_sum, whole_sum


def hour_label(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd-HH")


def day_label(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd")


def compact_day_label(ts) -> F.Column:
    return F.date_format(ts, "yyyyMMdd")


def valid_positions(messages: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Valid messages with the parsed ``fields``, each log position once.

    Copies of a position are identical rows, so de-duplicating the narrowed
    (position, fields) rows is the same as keeping one row per position; as a
    plain ``distinct`` it runs as a hash aggregate with map-side combining, and
    only the position and the fields a job needs cross the network.
    """
    keep = POSITION + (keep or [])
    return valid_access(messages, fields=fields, keep=keep).distinct()


def user_time(valid: DataFrame, grain: str) -> DataFrame:
    """Sum of ``duration_ms`` per (period, user); a visit counts wholly in its
    start hour (``grain='hour'``, ``yyyy-MM-dd-HH``) or day (``'day'``,
    ``yyyyMMdd``). A sum that does not fit 64 bits is null."""
    label = hour_label(F.col("ts")) if grain == "hour" else compact_day_label(F.col("ts"))
    return valid.groupBy(label.alias("period"), "user_name").agg(whole_sum(F.col("duration_ms")).alias("duration_ms"))


def user_time_both_grains(valid: DataFrame) -> DataFrame:
    """Hourly and daily user time from one pass: hourly sums are computed
    once and rolled up to days (an hour lies in exactly one day)."""
    hourly = valid.groupBy(F.date_trunc("hour", F.col("ts")).alias("h"), "user_name").agg(
        exact_sum(F.col("duration_ms")).alias("total")
    )
    fitting = F.col("total").try_cast("bigint").alias("duration_ms")
    hours = hourly.select(F.lit("hour").alias("grain"), hour_label(F.col("h")).alias("period"), "user_name", fitting)
    days = (
        hourly.groupBy(compact_day_label(F.col("h")).alias("period"), "user_name")
        .agg(F.sum("total").try_cast("bigint").alias("duration_ms"))
        .select(F.lit("day").alias("grain"), "period", "user_name", "duration_ms")
    )
    return hours.unionByName(days)


def user_time_cells(valid: DataFrame) -> DataFrame:
    """User time per hour and per day as sums to add to the counter cells:
    ``added``, and ``added_ts``, the latest arrival among the messages."""
    hourly = valid.groupBy(F.date_trunc("hour", F.col("ts")).alias("h"), "user_name").agg(
        exact_sum(F.col("duration_ms")).alias("added"), F.max("log_time").alias("added_ts")
    )

    def cell(table: str, period) -> F.Column:
        return F.struct(F.lit(table).alias("table_name"), F.concat(period, F.lit("-"), "user_name").alias("row_key"))

    both = F.array(cell("access-log-hour", hour_label(F.col("h"))), cell("access-log-day", compact_day_label(F.col("h"))))
    return (
        hourly.select(F.inline(both), F.lit("feature").alias("family"), F.lit("time").alias("qualifier"), "added", "added_ts")
        .groupBy("table_name", "row_key", "family", "qualifier")
        .agg(F.sum("added").try_cast("bigint").alias("added"), F.max("added_ts").alias("added_ts"))
    )


def hits_by_day_province(valid_with_province: DataFrame) -> DataFrame:
    return valid_with_province.groupBy(day_label(F.col("ts")).alias("day"), "province").agg(F.count(F.lit(1)).alias("hits"))


def last_seen_by_day_province(valid_with_province: DataFrame) -> DataFrame:
    """Latest *event* time per (day, province): ``max(start_ms)``, so a late
    message never moves it backwards."""
    return valid_with_province.groupBy(day_label(F.col("ts")).alias("day"), "province").agg(
        F.timestamp_millis(F.max("start_ms")).alias("last_seen")
    )


def traffic_by_day_province(valid_with_province: DataFrame) -> DataFrame:
    return valid_with_province.groupBy(day_label(F.col("ts")).alias("day"), "province").agg(
        F.count(F.lit(1)).alias("hits"), whole_sum(F.col("traffic")).alias("traffic")
    )


def client_mix(valid: DataFrame) -> DataFrame:
    return valid.groupBy(day_label(F.col("ts")).alias("day"), "os", "version").agg(F.count(F.lit(1)).alias("hits"))


def hourly_active(valid: DataFrame) -> DataFrame:
    """Distinct users and hits per hour.

    Distinct counting is done as two plain aggregations - (hour, user) first,
    then per hour - which Spark combines map-side; a hot user collapses to one
    partial row per task.
    """
    per_user = valid.groupBy(hour_label(F.col("ts")).alias("hour"), "user_name").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("hits"))


def distinct_users_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (mergeable sketches,
    relative standard deviation ``rsd``)."""
    return valid.groupBy(day_label(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("users_estimate")
    )


def late_arrivals(valid: DataFrame, threshold_ms: int = 600_000) -> DataFrame:
    delay = F.unix_millis(F.col("log_time")) - F.col("start_ms")
    return (
        valid.withColumn("_delay", delay)
        .groupBy(hour_label(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_delay") > threshold_ms).alias("late"),
            F.max("_delay").alias("max_delay_ms"),
        )
    )


def sessions(valid: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits per user: a request ``gap`` or more after the one before starts a
    new one. A ``session_window`` still joins requests exactly its gap apart, and
    times have milliseconds, so it is given half a millisecond less."""
    window = F.session_window("ts", f"{gap} -500 microseconds")
    return valid.groupBy("user_name", window).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        whole_sum(F.col("duration_ms")).alias("duration_ms"),
    ).drop("session_window")


def retention(valid: DataFrame) -> DataFrame:
    """(first_day, days_later, users) over the days on which users were active."""
    days = valid.select("user_name", F.to_date("ts").alias("day")).distinct()
    first = days.groupBy("user_name").agg(F.min("day").alias("first_day"))
    later = F.date_diff("day", "first_day").alias("days_later")
    counts = days.join(first, "user_name").groupBy("first_day", later).agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("first_day", F.date_format("first_day", "yyyy-MM-dd"))

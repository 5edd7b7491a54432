"""Reports over the archived access topics (``access_messages``) and the
address database (``ip_blocks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.access import POSITION, parse_access
from logflow.functions.sums import whole_sum
from logflow.operators.enrich import with_province
from logflow.operators.ranking import top_n_per_group
from logflow.operators import usage
from logflow.session import new_work_dir
from logflow.sources.tables import read_table
from logflow.streaming import rollup

DEFAULT_DAY = "2026-11-15"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_messages")


def _valid(spark: SparkSession, base: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    return usage.valid_positions(_messages(spark, base), fields=fields, keep=keep)


def _valid_with_province(spark: SparkSession, base: str, fields: list[str]) -> DataFrame:
    valid = _valid(spark, base, fields + ["ip"])
    return with_province(valid, read_table(spark, base, "ip_blocks")).drop("ip")


def access_parse_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every archived position once, parsed into the typed access log, with
    ``error`` naming why a line is invalid (null when valid)."""
    # Copies of a position are identical rows: distinct keeps one of each.
    return parse_access(_messages(spark, base), keep=POSITION).distinct()


def user_time_counters(spark: SparkSession, base: str) -> DataFrame:
    """(grain, period, user_name, duration_ms) for hourly and daily counters."""
    return usage.user_time_both_grains(_valid(spark, base, ["ts", "duration_ms", "user_name"]))


def province_counts(spark: SparkSession, base: str) -> DataFrame:
    return usage.hits_by_day_province(_valid_with_province(spark, base, ["ts"]))


def province_last_seen(spark: SparkSession, base: str) -> DataFrame:
    return usage.last_seen_by_day_province(_valid_with_province(spark, base, ["start_ms", "ts"]))


def province_report(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All provinces of one day with their hits; no rows for a day without data.

    The day filter is applied to the parsed event time before the shuffle."""
    start = F.to_timestamp(F.lit(day), "yyyy-MM-dd")
    valid = _valid_with_province(spark, base, ["ts"])
    one_day = valid.where((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY")))
    return one_day.groupBy("province").agg(F.count(F.lit(1)).alias("nums")).select(
        F.lit(day).alias("day"), "province", "nums"
    )


def top_provinces(spark: SparkSession, base: str, n: int = 7, day: str | None = None) -> DataFrame:
    counts = province_counts(spark, base)
    if day is not None:
        counts = counts.where(F.col("day") == day)
    ranked = top_n_per_group(counts, ["day"], [F.desc("hits"), F.asc("province")], n)
    return ranked.select("day", F.col("rank").cast("int"), "province", "hits")


def top_provinces_payload(spark: SparkSession, base: str, n: int = 7, day: str = DEFAULT_DAY) -> DataFrame:
    """One row of parallel arrays (days, provinces, nums) in rank order; empty
    arrays for a day without data."""
    ranked = top_provinces(spark, base, n=n, day=day)
    packed = ranked.agg(F.sort_array(F.collect_list(F.struct("rank", "province", "hits"))).alias("r"))
    return packed.select(
        F.transform("r", lambda x: F.lit(day)).alias("days"),
        F.transform("r", lambda x: x["province"]).alias("provinces"),
        F.transform("r", lambda x: x["hits"]).alias("nums"),
    )


def traffic_by_province_day(spark: SparkSession, base: str) -> DataFrame:
    return usage.traffic_by_day_province(_valid_with_province(spark, base, ["ts", "traffic"]))


def top_users_by_day(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    valid = _valid(spark, base, ["ts", "duration_ms", "user_name"])
    sums = valid.groupBy(usage.day_label(F.col("ts")).alias("day"), "user_name").agg(
        whole_sum(F.col("duration_ms")).alias("duration_ms")
    )
    ranked = top_n_per_group(sums, ["day"], [F.desc("duration_ms"), F.asc("user_name")], n)
    return ranked.select("day", F.col("rank").cast("int"), "user_name", "duration_ms")


def top_articles_by_day(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    valid = _valid(spark, base, ["ts", "article_id"]).where(F.col("article_id") != "")
    hits = valid.groupBy(usage.day_label(F.col("ts")).alias("day"), "article_id").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(hits, ["day"], [F.desc("hits"), F.asc("article_id")], n)
    return ranked.select("day", F.col("rank").cast("int"), "article_id", "hits")


def client_mix_by_day(spark: SparkSession, base: str) -> DataFrame:
    return usage.client_mix(_valid(spark, base, ["ts", "os", "version"]))


def hourly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return usage.hourly_active(_valid(spark, base, ["ts", "user_name"]))


def distinct_users_by_day_approx(spark: SparkSession, base: str) -> DataFrame:
    # Repeated rows cannot change a distinct count, so no position shuffle.
    from logflow.functions.access import valid_access

    valid = valid_access(_messages(spark, base), fields=["ts", "user_name"], keep=[])
    return usage.distinct_users_approx(valid)


def late_arrival_report(spark: SparkSession, base: str, threshold_minutes: int = 10) -> DataFrame:
    valid = _valid(spark, base, ["start_ms", "ts"], keep=["log_time"])
    return usage.late_arrivals(valid, threshold_ms=threshold_minutes * 60_000)


def resent_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines delivered at more than one log position of a topic, as left by
    at-least-once collectors. Groups are keyed by the exact value bytes;
    repeated rows of one position count once."""
    m = _messages(spark, base).where(F.col("msg_value").isNotNull() & (F.length("msg_value") > 0))
    positions = m.select("topic", "msg_value", "partition_id", "msg_offset", "log_time").dropDuplicates(POSITION)
    grouped = positions.groupBy("topic", "msg_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "topic", F.col("msg_value").cast("string").alias("line"), "copies", "first_log_time", "last_log_time"
    )


def ip_block_validation(spark: SparkSession, base: str) -> DataFrame:
    from logflow.operators.blocks import validate_blocks

    return validate_blocks(read_table(spark, base, "ip_blocks"))


def blocked_user_filter(spark: SparkSession, base: str, flags: list[tuple[str, bool | None]] | None = None) -> DataFrame:
    from logflow.operators.filters import drop_flagged

    if flags is None:
        flags = [("u0000007", True), ("u0000100", False), ("u0000200", None)]
    flag_df = spark.createDataFrame(flags, "user_name string, blocked boolean")
    valid = _valid(spark, base, ["user_name"])
    return drop_flagged(valid, flag_df, "user_name", "blocked").select(*POSITION, "user_name")


def tag_and_route_lines(spark: SparkSession, base: str, needle: str = "iOS") -> DataFrame:
    from logflow.operators.filters import route_by_substring

    m = _messages(spark, base).select(*POSITION, "msg_value").dropDuplicates(POSITION)
    return route_by_substring(m, needle).select(*POSITION, "route")


def message_headers_explode(spark: SparkSession, base: str, needle: str = "iOS") -> DataFrame:
    from logflow.operators.filters import message_headers, explode_headers

    m = _messages(spark, base).select(*POSITION, "msg_key", "msg_value").dropDuplicates(POSITION)
    return explode_headers(message_headers(m, needle), keep=POSITION)


def user_sessions(spark: SparkSession, base: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits: a pause of ``gap`` or more between two requests ends one."""
    valid = _valid(spark, base, ["ts", "duration_ms", "user_name"])
    return usage.sessions(valid, gap)


def user_retention_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen on a day, how many came back on each later day."""
    return usage.retention(_valid(spark, base, ["ts", "user_name"]))


def usage_counter_rollup(spark: SparkSession, base: str, upto: str = "2026-11-20") -> DataFrame:
    """Hourly user time kept as one output per arrival day, with the outputs of
    all days before ``upto`` merged into one."""
    root = new_work_dir(spark, "counter_store")
    valid = _valid(spark, base, ["ts", "duration_ms", "user_name"], keep=["log_time"])
    hourly = valid.groupBy(
        F.date_format("log_time", "yyyy-MM-dd").alias("segment"), usage.hour_label(F.col("ts")).alias("hour"), "user_name"
    ).agg(whole_sum(F.col("duration_ms")).alias("duration_ms"))
    rollup.create_store(hourly, root)
    rollup.roll_up(spark, root, ["hour", "user_name"], "duration_ms", upto)
    return rollup.read_store(spark, root).select("segment", "hour", "user_name", "duration_ms")

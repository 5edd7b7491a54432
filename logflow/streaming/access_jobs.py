"""Streaming jobs over access messages.

Input is a stream with the message-log shape (``topic``, ``partition_id``,
``msg_offset``, ``log_time``, ``msg_key``, ``msg_value``): a Kafka subscription
renamed by :func:`logflow.sources.messages.kafka_messages`, or an archived log
streamed from files. A position delivered twice (a replayed archive part) counts
once, however late the copy or the message itself arrives: the state holds the
ranges of offsets seen and nothing else. A source that gives each position once, like a
Kafka subscription with one checkpoint, needs no such state: pass
``repeats=False``.

Every job drains what is there and stops, or with an ``interval`` ("1 minute")
keeps running and returns its live query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.access import POSITION, parse_access, valid_access
from logflow.operators import cells as c
from logflow.operators import usage
from logflow.operators.enrich import with_province
from logflow.streaming import sinks
from logflow.streaming.keyed_state import fold_by_key, read_folded
from logflow.streaming.runner import for_each_batch, run_available
from logflow.streaming.running import write_running_totals
from logflow.streaming.seen import first_deliveries, merged_ranges


def distinct_positions(messages: DataFrame, repeats: bool = True) -> DataFrame:
    """Each position once, across batches, without any bound on its age."""
    if not repeats:
        return messages
    # Whole message bodies are costly to pass through Python; such jobs keep each position in Spark's own state.
    return messages.dropDuplicates(POSITION) if "msg_value" in messages.columns else first_deliveries(messages)


def usage_counters(messages: DataFrame, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Hourly and daily user-time counters.

    Each batch parses its messages once (cached for the batch), writes invalid
    lines with their reason to ``out/quarantine``, and writes the batch's
    sums - deltas - to the tables ``out/hourly`` and ``out/daily``; all below the
    batch's own folder, so a replayed batch replaces rather than adds.
    """
    stream = distinct_positions(messages.select(*POSITION, "log_time", "msg_value"), repeats)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_access(df, keep=POSITION + ["log_time"]).persist()
        try:
            bad = parsed.where(F.col("error").isNotNull())
            sinks.write_batch(bad, f"{out}/quarantine", batch_id)
            good = parsed.where(F.col("error").isNull())
            sinks.write_batch(good.drop("error"), f"{out}/access_log", batch_id)
            timed = good.where(F.col("ts").isNotNull())
            sinks.write_batch(usage.user_time(timed, "hour"), f"{out}/hourly", batch_id)
            sinks.write_batch(usage.user_time(timed, "day"), f"{out}/daily", batch_id)
        finally:
            parsed.unpersist()

    return for_each_batch(stream, batch, checkpoint, interval=interval)


def read_usage_counters(spark: SparkSession, out: str) -> DataFrame:
    """Both counter tables as one, with the ``grain`` of each row."""

    def table(grain: str, folder: str) -> DataFrame:
        totals = sinks.counter_totals(sinks.read_batches(spark, f"{out}/{folder}"), ["period", "user_name"], "duration_ms")
        return totals.select(F.lit(grain).alias("grain"), "period", "user_name", "duration_ms")

    return table("hour", "hourly").unionByName(table("day", "daily"))


def usage_store(messages: DataFrame, cells: DataFrame, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Add user time to the hourly and daily counters of a cell store.

    Each batch writes its sums for both tables to its own folder below
    ``out/added``, so a replayed batch adds nothing, and those that the stored
    ``cells`` cannot take to ``out/not_added``."""
    valid = valid_access(messages, fields=["ts", "user_name", "duration_ms"], keep=[*POSITION, "log_time"])

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(usage.user_time_cells(df), f"{out}/added", batch_id)
        added = df.sparkSession.read.parquet(sinks.batch_path(f"{out}/added", batch_id))
        sinks.write_batch(c.not_addable(cells, added), f"{out}/not_added", batch_id)

    return for_each_batch(distinct_positions(valid, repeats), batch, checkpoint, interval=interval)


def read_usage_store(spark: SparkSession, cells: DataFrame, out: str) -> DataFrame:
    """The cell store with everything added so far."""
    added = sinks.read_batches(spark, f"{out}/added")
    sums = added.groupBy(*c.CELL).agg(F.try_sum("added").alias("added"), F.max("added_ts").alias("added_ts"))
    return c.add_to_counters(cells, sums)


def _valid_with_province(messages: DataFrame, blocks: DataFrame, fields: list[str], repeats: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    valid = valid_access(messages, fields=[*fields, "ip"], keep=[*POSITION, *keep])
    return with_province(distinct_positions(valid, repeats), blocks).drop("ip")


def province_counts(messages: DataFrame, blocks: DataFrame, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Hits per (day, province) kept current. Each batch stores what it adds;
    :func:`read_province_counts` gives the totals. Late messages always count."""

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(usage.hits_by_day_province(df), out, batch_id)

    return for_each_batch(_valid_with_province(messages, blocks, ["ts"], repeats), batch, checkpoint, interval=interval)


def read_province_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.counter_totals(sinks.read_batches(spark, out), ["day", "province"], "hits")


def province_counts_by_hour(messages: DataFrame, blocks: DataFrame, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Which (day, province) totals the messages of each arrival hour changed,
    and their values after that hour. A batch may hold a part of an hour, one
    hour or many."""
    valid = _valid_with_province(messages, blocks, ["ts"], repeats, keep=("log_time",))

    def batch(df: DataFrame, batch_id: int) -> None:
        hour, day = usage.hour_label(F.col("log_time")), usage.day_label(F.col("ts"))
        counts = df.groupBy(hour.alias("batch_hour"), day.alias("day"), "province").agg(F.count(F.lit(1)).alias("new_hits"))
        write_running_totals(counts, out, batch_id, ["batch_hour"], ["day", "province"], "new_hits", "hits")

    return for_each_batch(valid, batch, checkpoint, interval=interval)


def province_last_seen(messages: DataFrame, blocks: DataFrame, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Latest event time per (day, province). Each batch stores its own latest
    times; :func:`read_province_last_seen` gives the latest of all."""

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(usage.last_seen_by_day_province(df), out, batch_id)

    return for_each_batch(_valid_with_province(messages, blocks, ["start_ms", "ts"], repeats), batch, checkpoint, interval=interval)


def read_province_last_seen(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, out).groupBy("day", "province").agg(F.max("last_seen").alias("last_seen"))


def _once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (rows.drop_duplicates() for rows in batches)


def joined_days(known: tuple | None, rows: pd.DataFrame) -> tuple:
    """Runs of consecutive days, as their first and last days, with the days of ``rows`` added."""
    first, last = (np.array(x, np.int64) for x in known or ([], []))
    day = rows["day"].to_numpy(np.int64)
    return tuple(x.tolist() for x in merged_ranges(np.append(first, day), np.append(last, day)))


def user_streaks(messages: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """Keep each user's runs of consecutive active days. Late messages may join two runs,
    and messages that come twice change nothing."""
    valid = valid_access(messages, fields=["ts", "user_name"], keep=[])
    days = valid.select("user_name", F.unix_date(F.to_date("ts")).alias("day"))
    # A busy user sends many messages a day; one row for each part of a task goes on.
    return fold_by_key(days.mapInPandas(_once, days.schema), ["user_name"], "first array<int>, last array<int>", joined_days, out, checkpoint, interval)


def read_user_streaks(spark: SparkSession, out: str) -> DataFrame:
    """The longest run of active days of every user (the earliest on a tie), and the latest one."""
    runs = F.transform(F.arrays_zip("first", "last"), lambda r: F.struct((r["first"] - r["last"] - 1).alias("less"), r["first"].alias("start")))
    folded = read_folded(spark, out, "user_name string").withColumn("longest", F.array_min(runs))
    day = lambda days: F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    end = F.element_at("last", -1)
    return folded.select(
        "user_name",
        (-F.col("longest.less")).alias("longest_days"),
        day(F.col("longest.start")).alias("longest_start"),
        (end - F.element_at("first", -1) + 1).alias("latest_days"),
        day(end).alias("last_day"),
    )


def province_hourly_windows(messages: DataFrame, blocks: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes", interval: str | None = None):
    """Hits per hourly event-time window and province with a lateness bound:
    windows are emitted once, when the watermark passes their end, and their
    state is dropped. The file sink's commit log makes the output exactly
    once."""
    marked = _valid_with_province(messages, blocks, ["ts"], repeats=True).withWatermark("ts", delay)
    counts = (
        marked.groupBy(F.window("ts", "1 hour").alias("w"), "province")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "province", "hits")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return run_available(writer, interval=interval)


def land_by_day(messages: DataFrame, out: str, checkpoint: str, fmt: str = "json", repeats: bool = True, interval: str | None = None):
    """Land every message line unchanged under ``landing_day=yyyy-MM-dd``
    (arrival day). The file sink commits each batch once, so a replayed batch
    adds no second copy. The default lands JSON lines, which keep each line
    with its log position; ``fmt='text'`` lands the bare lines."""
    stream = distinct_positions(messages.select(*POSITION, "log_time", "msg_value"), repeats)
    landed = stream.where(F.col("msg_value").isNotNull()).select(
        F.date_format("log_time", "yyyy-MM-dd").alias("landing_day"),
        *([] if fmt == "text" else POSITION),
        F.col("msg_value").cast("string").alias("line" if fmt != "text" else "value"),
    )
    writer = (
        landed.writeStream.outputMode("append").format(fmt).partitionBy("landing_day")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    return run_available(writer, interval=interval)


def route_lines(messages: DataFrame, needle: str, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Tag each message by a substring test on its body and write each route
    to its own folder (``route=tagged`` / ``route=other``)."""
    from logflow.operators.filters import message_headers, route_by_substring

    stream = distinct_positions(messages.select(*POSITION, "log_time", "msg_key", "msg_value"), repeats)
    tagged = route_by_substring(message_headers(stream, needle), needle)
    rows = tagged.select(*POSITION, "headers", "route", F.col("msg_value").cast("string").alias("line"))
    writer = (
        rows.writeStream.outputMode("append").format("parquet").partitionBy("route")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    return run_available(writer, interval=interval)


def blocklist_filter(messages: DataFrame, blocked: DataFrame, out: str, checkpoint: str, repeats: bool = True, interval: str | None = None):
    """Drop lines of blocked users (stream-static anti join) and pass the rest
    through whole, unparsed."""
    from logflow.operators.filters import drop_blocked_lines

    stream = distinct_positions(messages.select(*POSITION, "log_time", "msg_value"), repeats)
    kept = drop_blocked_lines(stream, blocked)
    rows = kept.select(*POSITION, F.col("msg_value").cast("string").alias("line"))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return run_available(writer, interval=interval)

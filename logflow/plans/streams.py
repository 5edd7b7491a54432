"""Streaming jobs run over the stored tables.

Each function streams a stored table (``stream_table``: the same file source a
live folder of archive parts would use), runs the streaming job with an
available-now trigger into a fresh folder under the session's checkpoint
root, and returns what its sink holds afterwards. Live deployments call the
jobs in ``logflow.streaming`` with a Kafka or folder stream instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from logflow.functions.access import POSITION
from logflow.operators.staff import STAFF_SCHEMA
from logflow.plans import access_reports
from logflow.session import new_work_dir
from logflow.sources.files import stream_csv
from logflow.sources.tables import read_table, stream_table
from logflow.streaming import access_jobs as aj
from logflow.streaming import jdbc, sinks, staff_jobs
from logflow.streaming import word_jobs as wj
from logflow.streaming.runner import run_available
from logflow.streaming.running import read_running_totals


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "access_messages")


def _lines(spark: SparkSession, base: str, table: str = "word_drops") -> DataFrame:
    return stream_table(spark, base, table)


# -- access messages ---------------------------------------------------------


def access_parse_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Parse every position once and write two tables in one pass: the typed
    access log (``quarantined=false``) and the invalid lines with their reason
    (``quarantined=true``). Returns both, as read back."""
    out, _ = _work(spark, "access_log")
    parsed = access_reports.access_parse_quarantine(spark, base)
    parsed.withColumn("quarantined", F.col("error").isNotNull()).write.partitionBy("quarantined").parquet(out)
    return spark.read.parquet(out).select(parsed.columns)


def usage_counters_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "usage_counters")
    aj.usage_counters(_messages(spark, base), out, ck)
    return aj.read_usage_counters(spark, out)


def usage_store_increment(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "usage_store")
    cells = read_table(spark, base, "usage_cells")
    aj.usage_store(_messages(spark, base), cells, out, ck)
    return aj.read_usage_store(spark, cells, out)


def province_counts_by_batch(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "province_counts_by_hour")
    aj.province_counts_by_hour(_messages(spark, base), read_table(spark, base, "ip_blocks"), out, ck)
    return read_running_totals(spark, out, ["batch_hour", "day", "province"], ["hits"])


def province_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "province_counts")
    aj.province_counts(_messages(spark, base), read_table(spark, base, "ip_blocks"), out, ck)
    return aj.read_province_counts(spark, out)


def province_last_seen_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "province_last_seen")
    aj.province_last_seen(_messages(spark, base), read_table(spark, base, "ip_blocks"), out, ck)
    return aj.read_province_last_seen(spark, out)


def user_streaks_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "user_streaks")
    aj.user_streaks(_messages(spark, base), out, ck)
    return aj.read_user_streaks(spark, out)


def province_hourly_windows_watermarked(spark: SparkSession, base: str, delay_minutes: int = 10) -> DataFrame:
    """Replay of the watermarked hourly-window stream with one batch per UTC
    hour of arrival (``log_time``), in time order, computed in one pass: each
    batch's watermark comes from a per-batch maximum table."""
    from logflow.operators import usage
    from logflow.operators.enrich import with_province
    from logflow.operators.windows import watermarked_sliding_counts

    valid = usage.valid_positions(read_table(spark, base, "access_messages"), fields=["ts", "ip"], keep=["log_time"])
    rows = with_province(valid, read_table(spark, base, "ip_blocks")).select(
        F.date_trunc("hour", "log_time").alias("batch_hour"), F.col("ts").alias("time"), "province"
    )
    counts = watermarked_sliding_counts(
        rows, ["batch_hour"], size="1 hour", slide="1 hour", delay_seconds=delay_minutes * 60, key="province"
    )
    return counts.withColumnRenamed("count", "hits")


def log_landing_by_day(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "landing")
    aj.land_by_day(_messages(spark, base), out, ck)
    landed = spark.read.option("basePath", out).schema("topic string, partition_id int, msg_offset bigint, line string, landing_day string").json(out)
    return landed.select("landing_day", *POSITION, "line")


def tag_and_route_lines(spark: SparkSession, base: str, needle: str = "iOS") -> DataFrame:
    out, ck = _work(spark, "routes")
    aj.route_lines(_messages(spark, base), needle, out, ck)
    return spark.read.parquet(out).select(*POSITION, "route")


def blocklist_stream_filter(spark: SparkSession, base: str, blocked: list[str] | None = None) -> DataFrame:
    blocked = blocked if blocked is not None else ["u0000007"]
    names = spark.createDataFrame([(b,) for b in blocked], "user_name string")
    out, ck = _work(spark, "blocklist")
    aj.blocklist_filter(_messages(spark, base), names, out, ck)
    return spark.read.parquet(out)


def offset_managed_usage_stream(spark: SparkSession, base: str, group: str = "usage-hourly") -> DataFrame:
    """Resume a group from its stored positions, sum user time per hour over
    unread messages, and store the new positions after each batch."""
    from logflow.streaming.offset_jobs import managed_hourly_usage, read_hourly_usage

    out, ck = _work(spark, "offset_managed_usage")
    managed_hourly_usage(_messages(spark, base), read_table(spark, base, "consumer_offsets"), group, out, ck)
    return read_hourly_usage(spark, out)


# -- staff CSV ---------------------------------------------------------------


def _staff_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType(STAFF_SCHEMA.fields + [StructField("year", IntegerType())])
    return stream_csv(spark, folder, schema)


def staff_csv_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of year-partitioned employee CSV files with the
    declared schema (append mode, no aggregation) and return what the file
    sink holds."""
    out, ck = _work(spark, "staff_csv")
    writer = _staff_stream(spark, folder).writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", ck)
    run_available(writer)
    return spark.read.parquet(out).select("year", "id", "name", "city", "salary")


def staff_top_from_folder(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Stream the same files and return the best-paid employees of every city and year."""
    out, ck = _work(spark, "staff_top")
    staff_jobs.top_paid_by_city(_staff_stream(spark, folder), out, ck, n)
    return staff_jobs.read_top_paid(spark, out)


# -- words -------------------------------------------------------------------


def word_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "word_count_per_batch")
    wj.per_batch_counts(_lines(spark, base), out, ck)
    return spark.read.parquet(out).select("path", "word", "count")


def word_count_sql_by_batch(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "word_count_sql")
    wj.sql_counts_by_file(_lines(spark, base), out, ck)
    return read_running_totals(spark, out, ["path", "word"], ["num", "cnt"])


def word_count_batch_files(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "word_count_batch_files")
    wj.per_batch_text_files(_lines(spark, base), out, ck)
    return wj.read_text_files(spark, out)


def batch_record_counts(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "batch_record_counts")
    wj.per_batch_record_counts(_lines(spark, base), out, ck)
    return spark.read.parquet(out).select("path", "records", "words")


def _derby(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return jdbc.derby_url(f"{root}/db"), f"{root}/checkpoint"


def word_totals_accumulate(spark: SparkSession, base: str, reset: bool = True) -> DataFrame:
    url, ck = _derby(spark, "word_totals")
    wj.accumulate_totals(_lines(spark, base), url, "WORD_TOTALS", ck, reset=reset)
    return jdbc.read_jdbc(spark, url, "WORD_TOTALS").select(F.col("word"), F.col("num"))


def word_counts_upsert(spark: SparkSession, base: str) -> DataFrame:
    url, ck = _derby(spark, "word_upsert")
    wj.upsert_running_counts(_lines(spark, base), url, "WORD_COUNTS", ck)
    return jdbc.read_jdbc(spark, url, "WORD_COUNTS").select(F.col("word"), F.col("num"))


def word_counts_append(spark: SparkSession, base: str) -> DataFrame:
    url, ck = _derby(spark, "word_append")
    wj.append_batch_counts(_lines(spark, base), url, "WORD_BATCH_COUNTS", ck)
    return jdbc.read_jdbc(spark, url, "WORD_BATCH_COUNTS").select(F.col("path"), F.col("word"), F.col("num"))


def word_counts_to_topic(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "word_topic")
    wj.publish_changed_counts(_lines(spark, base), ck, topic_root=out)
    return wj.read_topic_counts(spark, out)


def word_stream_json_files(spark: SparkSession, base: str, tag: str = "seen") -> DataFrame:
    out, ck = _work(spark, "word_json")
    wj.tokens_to_json(_lines(spark, base), tag, out, ck)
    return spark.read.schema("word string, value string").json(out)


def running_word_counts_complete(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "running_complete")
    wj.complete_counts(_lines(spark, base), out, ck, sep=" ")
    return wj.read_latest_batch(spark, out).select("value", "count")


def checkpointed_word_state(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "word_state")
    wj.state_totals(_lines(spark, base), out, ck)
    return wj.read_latest_batch(spark, out).select("word", "total")


def event_time_window_counts(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _work(spark, "event_windows")
    wj.window_counts(_lines(spark, base, "timed_words"), out, ck)
    return wj.read_latest_batch(spark, out).orderBy("window_start", "window_end", "word")


def watermarked_window_counts(timed_lines: DataFrame) -> DataFrame:
    """Stream timed word lines into windows with a lateness bound, and return the finished and the open ones."""
    spark = timed_lines.sparkSession
    out, ck = _work(spark, "watermarked_windows")
    wj.watermarked_window_counts(timed_lines, out, ck)
    return wj.read_window_counts(spark, out, ck)

"""Tagging, routing and blocklist filters over message and log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.text import strip_field
from logflow.operators.sizing import broadcast_if_small


def body_text(value_col: str = "msg_value") -> F.Column:
    """Message body as UTF-8 text, the empty string when absent."""
    return F.coalesce(F.col(value_col).cast("string"), F.lit(""))


def route_by_substring(messages: DataFrame, needle: str, value_col: str = "msg_value", tagged: str = "tagged", other: str = "other") -> DataFrame:
    """Add ``route``: ``tagged`` when the whole body contains ``needle``
    (case-sensitive), else ``other``. Nothing is dropped."""
    return messages.withColumn("route", F.when(F.contains(body_text(value_col), F.lit(needle)), tagged).otherwise(other))


def message_headers(messages: DataFrame, needle: str, value_col: str = "msg_value") -> DataFrame:
    """Add a ``headers`` map: ``topic``, ``collector`` (the message key, when
    present) and ``type`` (tag by substring test on the body)."""
    base = F.create_map(F.lit("topic"), F.col("topic"))
    kind = F.create_map(
        F.lit("type"), F.when(F.contains(body_text(value_col), F.lit(needle)), "tagged").otherwise("other")
    )
    collector = F.when(
        F.col("msg_key").isNotNull(), F.create_map(F.lit("collector"), F.col("msg_key").cast("string"))
    ).otherwise(F.create_map().cast("map<string,string>"))
    return messages.withColumn("headers", F.map_concat(base, collector, kind))


def explode_headers(df: DataFrame, keep: list[str], col: str = "headers") -> DataFrame:
    """One row per (row, header name, value); null values give no row."""
    return df.select(*keep, F.explode(col).alias("header", "value")).where(F.col("value").isNotNull())


def drop_flagged(rows: DataFrame, flags: DataFrame, key: str, flag: str) -> DataFrame:
    """Drop rows whose ``key`` has any true ``flag`` in ``flags``; keys that are
    absent, false or null keep their rows. The flag table is reduced to the
    distinct blocked keys and broadcast when provably small."""
    blocked = flags.where(F.col(flag)).select(key).distinct()
    return rows.join(broadcast_if_small(blocked), key, "left_anti")


def sixth_field_key(value_col: str = "msg_value") -> F.Column:
    """The user field (sixth tab field, trimmed) of a raw access line; null
    when the line is absent or has fewer than six fields."""
    parts = F.split(F.col(value_col).cast("string"), "\t", -1)
    return F.when(F.size(parts) >= 6, strip_field(F.get(parts, 5)))


def drop_blocked_lines(messages: DataFrame, blocked: DataFrame, key_col: str = "user_name", value_col: str = "msg_value") -> DataFrame:
    """Pass messages through whole unless their user is blocked; works on a
    stream joined with a static list (stream-static left anti join)."""
    keyed = messages.withColumn("_key", sixth_field_key(value_col))
    names = broadcast_if_small(blocked.select(F.col(key_col).alias("_key")).distinct())
    return keyed.join(names, "_key", "left_anti").drop("_key")

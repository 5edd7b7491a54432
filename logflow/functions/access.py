"""Parsing of access-log messages.

A message value is a UTF-8 line of nine tab-separated fields:

    start_ms  duration_ms  ip  category  article_id  user_name  traffic  version  os

``start_ms`` is the event time in epoch milliseconds and ``duration_ms`` a visit
length (not an end time). Fields are trimmed of spaces, tabs, CR and LF; fields
past the ninth are ignored. A line is valid when the value is present, has at
least nine fields, whole-number ``start_ms`` and ``duration_ms`` and a
non-empty ``user_name``; otherwise ``error`` names the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.text import strip_field

FIELDS = ["start_ms", "duration_ms", "ip", "category", "article_id", "user_name", "traffic", "version", "os"]
NUMERIC = {"start_ms", "duration_ms", "category", "traffic"}

# Reasons, in the order they are tested.
ERRORS = ["null_value", "bad_utf8", "too_few_fields", "bad_start", "bad_duration", "empty_user"]

_WHOLE = r"^[+-]?[0-9]+\z"

POSITION = ["topic", "partition_id", "msg_offset"]


def decoded_value(value: Column) -> Column:
    """The message value as text; null when absent or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def whole_number(text: Column) -> Column:
    """A whole base-10 number as ``bigint``; null otherwise (also on overflow)."""
    return F.when(text.rlike(_WHOLE), text.try_cast("bigint"))


# Milliseconds from the year 1 to the year 9999; times outside have no ``ts``.
TIMESTAMP_MS = (-62_135_596_800_000, 253_402_300_799_999)


def parse_access(messages: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Add typed access columns and ``error`` to a frame with ``msg_value``.

    ``keep`` lists input columns to carry (default: the message position and
    ``log_time``); ``fields`` limits the parsed columns to what a job needs, so
    the projection stays narrow before any shuffle.

    The line is split once per row: the trimmed fields are built in one
    projection and the typed columns come out of a one-row ``inline``, which
    the optimizer does not inline back into later filters (a filter on
    ``error`` would otherwise repeat the split for every field it tests).
    """
    keep = keep if keep is not None else POSITION + ["log_time"]
    wanted = fields if fields is not None else FIELDS[:1] + ["ts"] + FIELDS[1:]
    line = decoded_value(F.col("msg_value"))
    parts = F.split(line, "\t", -1)
    split_once = messages.select(
        *keep,
        F.col("msg_value").isNull().alias("_null"),
        line.isNull().alias("_undecodable"),
        F.size(parts).alias("_n"),
        F.array(*[strip_field(F.get(parts, i)) for i in range(len(FIELDS))]).alias("_f"),
    )
    f = F.col("_f")
    enough = F.col("_n") >= 9
    typed: dict[str, Column] = {}
    for i, name in enumerate(FIELDS):
        v = F.get(f, i)
        typed[name] = F.when(enough, whole_number(v) if name in NUMERIC else v)
    typed["ts"] = F.when(typed["start_ms"].between(*TIMESTAMP_MS), F.timestamp_millis(typed["start_ms"]))
    error = (
        F.when(F.col("_null"), "null_value")
        .when(F.col("_undecodable"), "bad_utf8")
        .when(~enough, "too_few_fields")
        .when(typed["start_ms"].isNull(), "bad_start")
        .when(typed["duration_ms"].isNull(), "bad_duration")
        .when(typed["user_name"] == "", "empty_user")
    )
    row = F.struct(*[typed[n].alias(n) for n in wanted], error.alias("error"))
    return split_once.select(*keep, F.inline(F.array(row)))


def valid_access(messages: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Valid messages only, with just ``keep`` and the parsed ``fields``. Where
    ``ts`` is asked for, a time that no timestamp can hold is in no hour or day
    and its line is left out."""
    parsed = parse_access(messages, keep=keep, fields=fields)
    valid = parsed.where(F.col("error").isNull()).drop("error")
    return valid.where(F.col("ts").isNotNull()) if "ts" in fields else valid

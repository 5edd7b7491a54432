"""Byte codecs for values kept in the wide-column counter store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def be_int64(value: Column) -> Column:
    """An 8-byte big-endian signed integer as ``bigint``; null for any other
    length. ``conv`` with a negative target base reads the 64-bit pattern as
    signed, so no Python runs per row."""
    return F.when(F.length(value) == 8, F.conv(F.hex(value), 16, -10).cast("bigint"))


def int64_be(number: Column) -> Column:
    """A ``bigint`` as 8 bytes, big-endian; the inverse of :func:`be_int64`."""
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


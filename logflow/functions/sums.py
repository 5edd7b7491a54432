"""Sums of whole numbers that may be of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: Column) -> Column:
    """The sum as a decimal, which more than 10**18 of the largest 64-bit numbers fit in."""
    return F.sum(value.cast("decimal(19,0)"))


def whole_sum(value: Column) -> Column:
    """The sum as ``bigint``; null if it does not fit, so that one absurd record never fails a job."""
    return exact_sum(value).try_cast("bigint")

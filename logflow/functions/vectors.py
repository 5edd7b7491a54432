"""Numeric text to feature arrays, and class decoding of score vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent. ``NaN`` and ``Infinity`` do not match, and a number too large for a
# double is not finite either.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_field(text: Column) -> Column:
    value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_numbers(fields: Column) -> Column:
    """``array<string>`` to ``array<double>``; an element that is not a finite
    decimal becomes null."""
    return F.transform(fields, decimal_field)


def all_present(arr: Column) -> Column:
    return F.forall(arr, lambda x: x.isNotNull())


def first_argmax(values: Column) -> Column:
    """0-based index of the first maximum (ties go to the lower index)."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)

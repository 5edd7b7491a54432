"""Employee CSV rows (``id,name,city,salary``) and JSON salary documents."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from logflow.operators.ranking import top_n

STAFF_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("salary", IntegerType()),
    ]
)

_WHOLE = r"^[+-]?[0-9]+\z"


def _int_field(text) -> F.Column:
    return F.when(text.rlike(_WHOLE), text.try_cast("int"))


def parse_staff_lines(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Rows as the CSV reader with the declared schema gives them: comma
    separated, no header, padding kept, surplus fields dropped, missing or
    non-integer numbers null, blank lines skipped; ``year`` from the
    ``year=YYYY`` folder of the path."""
    non_blank = lines.where(F.trim(F.col("line")) != "")
    parts = F.split(F.col("line"), ",", -1)
    year = F.regexp_extract(F.col(path_col), r"(?:^|/)year=([0-9]+)(?:/|$)", 1)
    return non_blank.select(
        F.when(year != "", year.try_cast("int")).alias("year"),
        _int_field(F.get(parts, 0)).alias("id"),
        F.get(parts, 1).alias("name"),
        F.get(parts, 2).alias("city"),
        _int_field(F.get(parts, 3)).alias("salary"),
    )


def best_paid(staff: DataFrame, n: int = 3) -> DataFrame:
    """The n best-paid distinct rows, ties broken by id."""
    rows = staff.where(F.col("salary").isNotNull() & F.col("id").isNotNull()).select("id", "name", "city", "salary").distinct()
    ranked = top_n(rows, [F.desc("salary"), F.asc("id")], n)
    return ranked.select(F.col("rank").cast("int"), "id", "name", "city", "salary")


def sorted_name_counts(staff: DataFrame) -> DataFrame:
    """Rows and highest salary per name, ascending by that salary (nulls
    first), then name."""
    return (
        staff.groupBy("name")
        .agg(F.count(F.lit(1)).alias("cnt"), F.max("salary").alias("max_salary"))
        .orderBy(F.asc_nulls_first("max_salary"), F.asc("name"))
    )


# What matters for finding where a JSON value ends: strings, also one that the
# document breaks off, and brackets.
_JSON_MARKS = re.compile(r'"(?:[^"\\]|\\.)*+(?:"|$)|[{}\[\]]', re.S)


def json_objects(body: str | None, flat: bool = False) -> Iterator[str]:
    """Each complete object of a document of concatenated JSON objects; if
    ``flat``, with the objects and arrays inside it replaced by ``null``. Depth is
    counted, not recursed into, so neither size nor nesting is limited."""
    depth, kept, at, start = 0, [], 0, 0
    for mark in _JSON_MARKS.finditer(body or ""):
        sign = mark[0]
        if sign in "{[":
            depth += 1
            if depth == 1:
                kept, at, start = [], mark.start(), mark.start()
            elif depth == 2:
                kept += [body[at : mark.start()], "null"]
        elif sign in "}]" and depth:
            depth -= 1
            if depth == 1:
                at = mark.end()
            elif depth == 0:
                yield "".join([*kept, body[at : mark.end()]]) if flat else body[start : mark.end()]


def _salaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, body in zip(batch["path"], batch["body"]):
            for text in json_objects(body, flat=True):
                try:
                    found = json.loads(text)
                except ValueError:
                    continue
                if isinstance(found, dict):
                    name, salary = found.get("name"), found.get("salary")
                    number = isinstance(salary, (int, float)) and not isinstance(salary, bool) and abs(salary) < 1e308
                    rows.append((path, name if isinstance(name, str) else None, float(salary) if number else None))
        yield pd.DataFrame(rows, columns=["path", "name", "salary"]).astype({"salary": "float64"})


def salary_objects(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per complete JSON object of each document (an object cut off at
    the end of a document is skipped). ``salary`` is kept only when it is a
    JSON number; a number that is none reads as null or NaN."""
    found = docs.select("path", F.col(body_col).alias("body")).mapInPandas(_salaries, "path string, name string, salary double")
    return found.withColumn("salary", F.nanvl("salary", F.lit(None).cast("double")))


def salary_band(objects: DataFrame, lo: float, hi: float, closed: str = "right") -> DataFrame:
    upper = F.col("salary") <= hi if closed == "right" else F.col("salary") < hi
    return objects.where((F.col("salary") > lo) & upper)

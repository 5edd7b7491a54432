"""Tables that are changed in place, bucket by bucket.

Rows are dealt to buckets by a hash of their key columns. A change rewrites only the
buckets that it touches and then records, as a new version, which files each bucket
consists of now. Readers follow the newest complete record: while a change is written,
and after one that broke off, they see the version before. One change at a time may run.

Below the table's folder, ``files`` holds the rows, ``versions`` the records and ``empty``
the columns. Files of old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 16
_BUCKET = "_bucket"
RECORD = "bucket int, folder string"


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def newest_version(spark: SparkSession, root: str) -> int | None:
    """The number of the newest complete version; none if there is no table."""
    return max((int(done.split("/")[-2]) for done in _names(spark, f"{root}/versions/*/_SUCCESS")), default=None)


def _folders(spark: SparkSession, root: str) -> dict[int, str]:
    record = spark.read.schema(RECORD).parquet(f"{root}/versions/{newest_version(spark, root)}")
    return {row["bucket"]: row["folder"] for row in record.collect()}


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, root: str, keys: list[str], buckets: int) -> dict[int, str]:
    """Write rows below a new folder, which no record names yet. Large buckets are split over several tasks."""
    folder = uuid.uuid4().hex
    dealt = rows.withColumn(_BUCKET, _bucket(keys, buckets)).hint("rebalance", _BUCKET)
    dealt.write.partitionBy(_BUCKET).parquet(f"{root}/files/{folder}")
    written = _names(rows.sparkSession, f"{root}/files/{folder}/{_BUCKET}=*")
    return {int(path.rsplit("=", 1)[1]): folder for path in written}


def _record(spark: SparkSession, root: str, version: int, folders: dict[int, str]) -> None:
    rows = spark.createDataFrame(sorted(folders.items()), RECORD)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/versions/{version}")


def create(rows: DataFrame, root: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Version 0 of a new table."""
    rows.limit(0).write.mode("overwrite").parquet(f"{root}/empty")
    _record(rows.sparkSession, root, 0, _write(rows, root, keys, buckets))


def read(spark: SparkSession, root: str, only: list[int] | None = None) -> DataFrame:
    """The newest version, or some of its buckets."""
    folders = _folders(spark, root)
    paths = [f"{root}/files/{folder}/{_BUCKET}={bucket}" for bucket, folder in folders.items() if only is None or bucket in only]
    columns = spark.read.parquet(f"{root}/empty")
    return spark.read.schema(columns.schema).parquet(*paths) if paths else columns


def change(root: str, changes: DataFrame, keys: list[str], rule: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None, buckets: int = BUCKETS) -> list[int]:
    """Replace the rows of every bucket that ``changes`` has keys of by ``rule(rows, changes)``, and return these buckets.

    ``keys`` and ``buckets`` are those of :func:`create`. A change with a ``version`` counts once:
    nothing is written if the table is there already."""
    spark = changes.sparkSession
    newest = newest_version(spark, root)
    version = newest + 1 if version is None else version
    touched = [row[0] for row in changes.select(_bucket(keys, buckets)).distinct().collect()]
    if touched and version > newest:
        kept = {bucket: folder for bucket, folder in _folders(spark, root).items() if bucket not in touched}
        _record(spark, root, version, kept | _write(rule(read(spark, root, touched), changes), root, keys, buckets))
    return touched

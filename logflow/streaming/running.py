"""Running totals kept current batch by batch, without reading the history again.

A snapshot holds the newest total of every key, in buckets, and each batch adds its values
to it. The totals along the way follow from there backwards: the newest total less what
came later. So a batch reads earlier ones only for keys with late values, and only from
the earliest late value on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources import bucketed
from logflow.streaming import sinks


def write_running_totals(counts: DataFrame, root: str, batch_id: int, order: list[str], keys: list[str], value: str, total: str) -> None:
    """Store a batch's ``value`` per ``order`` and ``keys`` (not null), and emit each running ``total`` that it changed.

    Totals of the same keys run along ``order``, whatever part of it one batch
    holds. What arrives late changes the totals after it too; they are emitted again.
    A batch that is run again adds nothing."""
    spark = counts.sparkSession
    sinks.write_batch(counts, f"{root}/counts", batch_id)
    new = spark.read.parquet(sinks.batch_path(f"{root}/counts", batch_id))
    by, along = ", ".join(keys), ", ".join(order)
    added = spark.sql(
        f"SELECT {by}, sum({value}) AS total, min(struct({along})) AS since, max(struct({along})) AS until FROM {{new}} GROUP BY {by}", new=new
    ).persist()
    try:
        totals = _add_to_snapshot(added, f"{root}/snapshot", batch_id, keys)
        rows = new.select(*order, *keys, value)
        late = spark.sql(f"SELECT {by}, since FROM {{added}} JOIN {{totals}} USING ({by}) WHERE before >= since", added=added, totals=totals)
        earliest = late.agg(F.min(f"since.{order[0]}")).first()[0]
        if earliest is not None:
            stored = sinks.read_batches(spark, f"{root}/counts").where((F.col("batch_id") < batch_id) & (F.col(order[0]) >= F.lit(earliest)))
            rows = rows.unionByName(stored.join(late, keys).where(F.struct(*order) >= F.col("since")).select(rows.columns))
        changed = spark.sql(
            f"""
            WITH counts AS (SELECT {along}, {by}, sum({value}) AS {value} FROM {{rows}} GROUP BY {along}, {by}),
            sums AS (SELECT *, sum({value}) OVER (PARTITION BY {by} ORDER BY {", ".join(f"{c} DESC" for c in order)}) - {value} AS later FROM counts)
            SELECT {along}, {by}, {value}, total - later AS {total} FROM sums JOIN {{totals}} USING ({by})
            """,
            rows=rows,
            totals=totals.select(*keys, "total"),
        )
        sinks.write_batch(changed, f"{root}/changed", batch_id)
    finally:
        added.unpersist()


def _add_to_snapshot(added: DataFrame, snapshot: str, batch_id: int, keys: list[str]) -> DataFrame:
    """The new totals of the buckets that a batch has keys of, with how far each key had come
    ``before`` the last batch that held it."""
    spark = added.sparkSession
    if bucketed.newest_version(spark, snapshot) is None:
        bucketed.create(added.select(*keys, "total", "until", F.col("until").alias("before")).limit(0), snapshot, keys)

    def rule(old: DataFrame, more: DataFrame) -> DataFrame:
        return spark.sql(
            f"""
            SELECT {", ".join(keys)}, ifnull(o.total, 0) + ifnull(m.total, 0) AS total, greatest(o.until, m.until) AS until,
                   if(m.until IS NULL, o.before, o.until) AS before
            FROM {{old}} o FULL JOIN {{more}} m USING ({", ".join(keys)})
            """,
            old=old,
            more=more,
        )

    touched = bucketed.change(snapshot, added, keys, rule, version=batch_id + 1)
    return bucketed.read(spark, snapshot, touched)


def read_running_totals(spark: SparkSession, root: str, keys: list[str], values: list[str]) -> DataFrame:
    """What :func:`write_running_totals` emitted last for each of ``keys``."""
    return sinks.keyed_latest(sinks.read_batches(spark, f"{root}/changed"), keys, values)

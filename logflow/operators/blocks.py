"""Checks of the address database before it is used for range lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.net import MAX_IPV4
from logflow.operators.enrich import BUCKET_BITS


def validate_blocks(blocks: DataFrame) -> DataFrame:
    """One row per (block, issue): ``bad_bounds``, ``overlap`` or ``bad_region``.

    Overlaps are found without comparing all pairs: every block is listed under
    each /16 bucket it touches, and within a bucket, ordered by start, a block
    overlaps another exactly when an earlier block's end reaches its start or
    the next block starts before its end. Two overlapping blocks share an
    address and therefore a bucket, so the test is exact; a bucket holds at
    most 65,536 distinct blocks.
    """
    b = blocks.select("start_ip", "end_ip", "region_info")
    bad_bounds = b.where(
        (F.col("start_ip") > F.col("end_ip"))
        | (F.col("start_ip") < 0)
        | (F.col("end_ip") < 0)
        | (F.col("start_ip") > MAX_IPV4)
        | (F.col("end_ip") > MAX_IPV4)
    ).select("start_ip", "end_ip", F.lit("bad_bounds").alias("issue"))
    bad_region = b.where(F.size(F.split("region_info", r"\|", -1)) != 5).select(
        "start_ip", "end_ip", F.lit("bad_region").alias("issue")
    )

    lo = F.greatest(F.col("start_ip"), F.lit(0))
    hi = F.least(F.col("end_ip"), F.lit(MAX_IPV4))
    spans = (
        b.where((F.col("start_ip") <= F.col("end_ip")) & (hi >= lo))
        .select("start_ip", "end_ip", F.explode(F.sequence(F.shiftright(lo, BUCKET_BITS), F.shiftright(hi, BUCKET_BITS))).alias("bucket"))
    )
    w = Window.partitionBy("bucket").orderBy("start_ip", "end_ip")
    flagged = (
        spans.withColumn("prev_end", F.max("end_ip").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("next_start", F.lead("start_ip").over(w))
        .where((F.col("prev_end") >= F.col("start_ip")) | (F.col("next_start") <= F.col("end_ip")))
        .select("start_ip", "end_ip")
        .distinct()
        .select("start_ip", "end_ip", F.lit("overlap").alias("issue"))
    )
    return bad_bounds.unionByName(flagged).unionByName(bad_region).distinct()

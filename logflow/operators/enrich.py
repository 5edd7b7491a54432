"""Address-to-region enrichment as a range join that plans as a hash join.

The address database holds inclusive ``[start_ip, end_ip]`` blocks with a
``country|area|province|city|isp`` record. A pure ``BETWEEN`` join would be a
nested loop, so each block is exploded over the /16 buckets it touches and
joined on ``ip >> 16`` with the range test as a residual condition. Blocks are
small and fixed in size, so the bucket table is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.net import MAX_IPV4, ipv4_to_long
from logflow.operators.sizing import broadcast_if_small

BUCKET_BITS = 16


def region_province(region_info) -> F.Column:
    """Third part of a five-part ``|`` record, unchanged; ``''`` otherwise."""
    parts = F.split(region_info, r"\|", -1)
    return F.when(F.size(parts) == 5, F.get(parts, 2)).otherwise(F.lit(""))


def block_buckets(blocks: DataFrame) -> DataFrame:
    """One row per (/16 bucket, block) with the block's bounds and province.

    Blocks with inverted bounds can match no address and are left out; bounds
    are clamped to the IPv4 space before bucketing.
    """
    lo = F.greatest(F.col("start_ip"), F.lit(0))
    hi = F.least(F.col("end_ip"), F.lit(MAX_IPV4))
    return (
        blocks.where(F.col("start_ip") <= F.col("end_ip"))
        .where((F.col("end_ip") >= 0) & (F.col("start_ip") <= MAX_IPV4))
        .select(
            F.explode(F.sequence(F.shiftright(lo, BUCKET_BITS), F.shiftright(hi, BUCKET_BITS))).alias("_bucket"),
            F.col("start_ip").alias("_lo"),
            F.col("end_ip").alias("_hi"),
            region_province(F.col("region_info")).alias("_province"),
        )
    )


def with_province(df: DataFrame, blocks: DataFrame, ip_col: str = "ip", out: str = "province") -> DataFrame:
    """Add ``out``: the province of the block holding ``ip_col``, or ``''`` when
    the address does not parse or falls in no block.

    The block table must not overlap (``ip_block_validation`` checks it); the
    left join keeps every input row.
    """
    buckets = broadcast_if_small(block_buckets(blocks))
    num = ipv4_to_long(F.col(ip_col))
    keyed = df.withColumn("_ipnum", num).withColumn("_ipbucket", F.shiftright(F.col("_ipnum"), BUCKET_BITS))
    joined = keyed.join(
        buckets,
        (F.col("_ipbucket") == F.col("_bucket")) & F.col("_ipnum").between(F.col("_lo"), F.col("_hi")),
        "left",
    )
    return joined.withColumn(out, F.coalesce(F.col("_province"), F.lit(""))).drop(
        "_ipnum", "_ipbucket", "_bucket", "_lo", "_hi", "_province"
    )

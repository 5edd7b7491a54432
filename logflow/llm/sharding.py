"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming its next free slot, until the table
is full. All shards then own the same number of slots, give or take one, and
adding or removing a shard moves little more than that shard's documents.
A document's slot is its hash modulo the table size.

The table has ``TABLE_SIZE`` rows whatever the corpus, so it is broadcast.

Defined results: documents without an id are placed by their text; repeated rows
share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.tables import read_table

TABLE_SIZE = 65_537
SHARDS = 64


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot. ``size`` must be prime, so that each step visits all slots."""
    if not shards:
        raise ValueError("at least one shard is needed")
    state = []
    for shard in sorted(shards):
        digest = hashlib.sha256(shard.encode()).digest()
        offset, step = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        state.append([shard, offset, step])
    owners: list[str | None] = [None] * size
    free = size
    while free:
        for turn in state[:free]:
            shard, slot, step = turn
            while owners[slot] is not None:
                slot = (slot + step) % size
            owners[slot] = shard
            turn[1] = (slot + step) % size
            free -= 1
    return owners


def slot_of(doc_id: Column, text: Column, size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(size))


def placed(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with its columns in ``row``, and the ``slot`` and ``shard`` of each document."""
    owners = docs.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot long, shard string")
    rows = docs.select(F.struct(*docs.columns).alias("row"), slot_of(docs["doc_id"], docs["text"], size).alias("slot"))
    return rows.join(F.broadcast(owners), "slot")


def write_shards(docs: DataFrame, path: str, shards: list[str], files_per_shard: int = 1) -> None:
    """Write each shard to its own folder, in so many files; slots deal a shard's rows to its files."""
    rows = placed(docs, shards).withColumn("file", F.pmod(F.xxhash64("slot"), F.lit(files_per_shard)))
    dealt = rows.repartition(len(shards) * files_per_shard, "shard", "file")
    dealt.select("row", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard that every document belongs to."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return placed(docs, shard_names(SHARDS)).select("row.doc_id", "slot", "shard")

"""Groups of documents whose word shingles are nearly the same.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 85 %; linked documents form groups.

1. One scan gives each document the size of its set, a key of the whole set, a
   SuperMinHash signature and the keys of its bands. Equal sets are one class
   from here on, however many copies there are.
2. Classes that share a band meet. Signatures alone then tell which of them can
   be similar at all, far below the threshold; those form clusters.
3. The full sets of a cluster's classes are compared. Large clusters are cut
   into blocks and every two blocks meet in a task of their own, so no link
   depends on the size of a cluster and no task grows with it. A task returns
   a spanning tree of the links it confirms, not all of them.
4. Union-find joins the trees, and the groups go back to all copies.

Two sets at the threshold share no band with a chance of 1 in 10^8.

Defined results: documents without words or text, and rows without an id, are
linked with nothing; rows repeated with one id count as one document; other
columns pass through ``drop_near_duplicates`` untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.components import components
from logflow.llm.staging import stored
from logflow.llm.superminhash import band_keys, mixed, shingle_set, signature
from logflow.operators.sizing import broadcast_if_small
from logflow.sources.tables import read_table

SIMILAR_PERCENT = 85
BANDS, BAND_ROWS = 32, 5
SLOTS = BANDS * BAND_ROWS
# Signatures estimate similarity with a deviation of at most 0.03, so sets at
# the threshold are never estimated below this.
LEAST_ESTIMATE = 0.68
# Classes that may meet in one bucket; in a larger bucket all count as possibly similar.
BUCKET_CLASSES = 1_000
# Shingles that one block of full sets holds on average.
BLOCK_SHINGLES = 400_000

SKETCH = "doc_id long, n_shingles long, set_key binary, marks binary, bands array<long>"


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            elements = shingle_set(text)
            if len(elements):
                values = signature(elements, SLOTS)
                key = np.array([len(elements), elements.sum(), mixed(elements).sum()], np.uint64).tobytes()
                rows.append((doc_id, len(elements), key, values.astype(np.uint8).tobytes(), band_keys(values, BAND_ROWS).view(np.int64)))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "marks", "bands"])


def _possible_links(buckets: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket, a spanning forest of the classes whose signatures are close enough."""
    for batch in buckets:
        found = []
        for ids, marks in zip(batch["ids"], batch["marks"]):
            rows = np.frombuffer(b"".join(marks), np.uint8).reshape(-1, SLOTS)
            close = _spanning(len(ids), lambda i, rest: (rows[rest] == rows[i]).mean(axis=1) >= LEAST_ESTIMATE)
            found += [(max(ids[a], ids[b]), min(ids[a], ids[b])) for a, b in close]
        yield pd.DataFrame(found, columns=["high", "low"], dtype="int64")


def _spanning(n: int, linked) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest of ``n`` nodes; ``linked(i, rest)`` tells which of ``rest`` are linked to ``i``."""
    rest = np.arange(n)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            near = linked(i, rest)
            for k in rest[near]:
                yield i, k
                reached.append(k)
            rest = rest[~near]


def _confirmed_links(block: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links between the full sets of one block pair."""
    ids = block["doc_id"].to_numpy()
    sets = [shingle_set(text) for text in block["text"]]
    sizes = np.array([len(s) for s in sets])
    # Shingles as numbers from 0, each with the list of the sets that hold it.
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, number, holders = np.unique(flat, return_inverse=True, return_counts=True)
    by_shingle = owner[np.argsort(number, kind="stable")]
    first = np.concatenate([[0], np.cumsum(holders)])
    own = np.split(number, np.cumsum(sizes)[:-1])

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        shared = own[i][holders[own[i]] > 1]
        lengths = holders[shared]
        at = np.repeat(first[shared] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(by_shingle[at], minlength=len(ids))[rest]
        return 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[rest] - common)

    found = [(max(ids[a], ids[b]), min(ids[a], ids[b])) for a, b in _spanning(len(ids), linked)]
    return pd.DataFrame(found, columns=["high", "low"], dtype="int64")


def _clusters(classes: DataFrame) -> DataFrame:
    """``doc_id, cluster`` of every class that may be similar to another one."""
    places = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    members = stored(places.join(shared, "band"), "shared_bands")
    small = (
        members.where(F.col("n") <= BUCKET_CLASSES)
        .join(classes.select("doc_id", "marks"), "doc_id")
        .groupBy("band")
        .agg(F.collect_list(F.struct("doc_id", "marks")).alias("met"))
        .select(F.col("met.doc_id").alias("ids"), F.col("met.marks").alias("marks"))
        .mapInPandas(_possible_links, "high long, low long")
    )
    large = members.where(F.col("n") > BUCKET_CLASSES).select(F.col("doc_id").alias("high"), F.col("least").alias("low"))
    return components(small.union(large)).toDF("doc_id", "cluster")


def _block_pairs(texts: DataFrame, n_blocks: Column, block: Column) -> DataFrame:
    """Every row once for each pair of blocks that its own block is in."""
    other = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other")
    pairs = texts.select("doc_id", "text", "cluster", n_blocks.alias("n_blocks"), block.alias("block"), other)
    # Two blocks meet once; a block alone needs no task unless it is the only one.
    pairs = pairs.where((F.col("n_blocks") == 1) | (F.col("block") != F.col("other")))
    return pairs.withColumn("pair", F.struct(F.least("block", "other"), F.greatest("block", "other")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least id that each document is linked to, directly or not."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = stored(texts.mapInPandas(_sketches, SKETCH), "sketches")
    with_words = sketches.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    copies = with_words.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = stored(
        with_words.dropDuplicates(["doc_id", "set_key"]).join(copies, ["set_key", "doc_id"], "left_semi"), "classes"
    )

    clusters = stored(_clusters(classes), "clusters")
    sizes = clusters.join(classes, "doc_id").groupBy("cluster").agg(F.sum("n_shingles").alias("size"))
    members = clusters.join(sizes, "cluster").select(
        F.col("doc_id").alias("member"), "cluster", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks")
    )
    wanted = texts.join(broadcast_if_small(members), F.col("doc_id") == F.col("member")).dropDuplicates(["doc_id"])
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    links = (
        _block_pairs(wanted, F.col("n_blocks"), block)
        .groupBy("cluster", "pair")
        .applyInPandas(_confirmed_links, "high long, low long")
    )
    groups = components(links)

    joined = copies.join(groups, F.col("doc_id") == F.col("node")).select(F.col("set_key").alias("key"), "root")
    single = copies.join(groups, F.col("doc_id") == F.col("node"), "left_anti").select("set_key", "doc_id")
    found = joined.union(single)
    return sketches.join(found, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that every document is in; the first document of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with their columns unchanged."""
    dropped = near_duplicate_groups(docs).where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id")
    return rows.join(broadcast_if_small(stored(dropped, "copies")), F.col("doc_id") == F.col("dropped"), "left_anti").select("row.*")

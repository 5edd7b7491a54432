"""Mine hard negatives for contrastive training: rows of another label that score close to a positive.

Each component x of a vector becomes floor(256 * x); the score of two rows is their integer
inner product, so results are exact and ties are real. An anchor's positives are its
best-scoring rows of the same label. Its negatives for a positive are the best rows of other
labels whose score lies between two shares of the positive's: near enough to teach something,
but not so near that the label itself is in doubt.

Rows are dealt into blocks, anchors into parts, and every part meets every block. A block
keeps one list for each dimension, sorted by value, and answers an anchor with the threshold
algorithm: it reads all lists from the end that the anchor's sign prefers, scores each row
that turns up, and stops once no unread row can beat the last one kept for any window.
The best rows of all blocks are then ranked together.

The search is exact, so its work is the number of anchors times the number of rows; memory
depends on the sizes of a block and a part only.

Defined results: rows with a null id, label, vector or component, or with a component that is
not finite, take no part; of rows that share an id, the one with the least label and vector counts;
short vectors are filled up with zeros; components beyond 65,536 either way count as that; equal
scores are ordered by id; an anchor without positives, or without rows in a window, has no
rows there; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.staging import stored

SCALE, MOST = 256, 65_536
BLOCK_ROWS, PART_ANCHORS = 16_384, 4_096
FIRST_DEPTH = 32
EXACT_IN_FLOATS = 2**53
ANY_SCORE = 2**62  # more than any score


class SortedLists:
    """Rows with one list per dimension, sorted by value. The rows come in the order of their ids."""

    def __init__(self, vectors: np.ndarray):
        small = vectors.shape[1] * SCALE * MOST * int(np.abs(vectors).max(initial=0)) < EXACT_IN_FLOATS
        self.vectors = vectors.astype(np.float64 if small else np.int64)
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, its first ``k`` allowed rows and their scores."""
        n, used = len(self.vectors), np.flatnonzero(anchor)
        used = used if len(used) else np.zeros(1, np.int64)
        falling = anchor[used, None] > 0
        seen, scores, depth = np.zeros(n, bool), np.zeros(n, np.int64), 0
        while not seen.all():
            end = min(n, max(FIRST_DEPTH, 2 * depth))
            places = np.arange(depth, end)
            turned_up = np.zeros(n, bool)
            turned_up[self.order[used[:, None], np.where(falling, n - 1 - places, places)]] = True
            new = np.flatnonzero(turned_up & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen[new], depth = True, end
            ranked = np.append(-ANY_SCORE - 1, np.sort(scores[seen & allowed]))
            kth = np.searchsorted(ranked, high, side="right") - k
            full = kth >= np.searchsorted(ranked, low)
            threshold = anchor[used] @ self.values[used, np.where(falling[:, 0], n - end, end - 1)]
            if (threshold < np.where(full, ranked.take(kth, mode="clip"), low)).all():
                break
        rows = np.flatnonzero(seen & allowed)
        rows = rows[np.argsort(-scores[rows], kind="stable")]
        ranked = -scores[rows]
        first, end = np.searchsorted(ranked, -high), np.searchsorted(ranked, -low, side="right")
        return [(rows[a : min(a + k, b)], -ranked[a : min(a + k, b)]) for a, b in zip(first.tolist(), end.tolist())]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64)
    return table["id"].to_numpy(), table["label"].to_numpy(), values.reshape(len(table), len(values) // max(1, len(table)))


def _found(names: list[str], parts: list[tuple]) -> pa.Table:
    """A table of whole numbers; each part gives a value or an array for every column."""
    rows = [np.stack(np.broadcast_arrays(*part)).astype(np.int64) for part in parts]
    return pa.table(dict(zip(names, np.concatenate([np.zeros((len(names), 0), np.int64), *rows], axis=1))))


POSITIVE = ["anchor_id", "positive_id", "positive_score"]
NEGATIVE = [*POSITIVE, "negative_id", "negative_score"]


def _positives(k: int):
    """The ``k`` best rows of the anchor's label, in lists of that label only."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, vectors = _columns(rows.sort_by("id"))
        lists, found, every = {}, [], np.array([ANY_SCORE])
        for anchor, label, vector in zip(*_columns(anchors)):
            if label not in lists:
                same = labels == label
                lists[label] = ids[same], SortedLists(vectors[same])
            own_ids, own = lists[label]
            ((at, scores),) = own.best(vector, own_ids != anchor, -every, every, k)
            found.append((anchor, own_ids[at], scores))
        return _found(POSITIVE, found)

    return search


def _negatives(k: int, shares: tuple[int, int]):
    """The ``k`` best rows of other labels in the window of each positive."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, vectors = _columns(rows.sort_by("id"))
        lists, found = SortedLists(vectors), []
        for anchor, label, vector, positives in zip(*_columns(anchors), anchors["positives"].to_pylist()):
            goals = np.array([p["positive_score"] for p in positives])
            low, high = -(-shares[0] * goals // 100), shares[1] * goals // 100
            possible = np.flatnonzero(low <= high)
            if len(possible):
                windows = lists.best(vector, labels != label, low[possible], high[possible], k)
                found += [(anchor, positives[i]["positive_id"], goals[i], ids[at], scores) for i, (at, scores) in zip(possible, windows)]
        return _found(NEGATIVE, found)

    return search


def _every_block(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, search, names: list[str]) -> DataFrame:
    """``search`` in every pair of a block of rows and a part of the anchors."""

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        once = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
        return once.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).repartition(2 * blocks * parts, "block", "part")

    met = dealt(rows, "block", blocks, "part", parts).groupBy("block", "part").cogroup(dealt(anchors, "part", parts, "block", blocks).groupBy("block", "part"))
    return met.applyInArrow(search, ", ".join(f"{name} long" for name in names))


def _first(found: DataFrame, k: int, keys: list[str], score: str, row_id: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that take part, once for each id."""
    known = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    within = lambda x: F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x.cast("double")))
    whole = F.transform("vector", lambda x: F.floor(SCALE * within(x)).cast("int"))
    taken = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & known)
    rows = taken.select(F.col("id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, shares: tuple[int, int] = (30, 90)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id, label, vector``; ``is_anchor`` picks anchors by these columns.
    ``shares`` are the least and the largest negative score in hundredths of the positive's.
    """
    rows = stored(integer_vectors(vectors), "integer_vectors")
    n, n_anchors, length = rows.agg(F.count("id"), F.count_if(is_anchor), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(max(1, length or 0)) - F.size("vector")))
    rows = rows.select("id", "label", filled.alias("vector"))
    anchors = rows.where(is_anchor).toDF(*rows.columns)  # columns of its own, as it meets the rows again
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    blocks, parts = max(tasks, -(-n // BLOCK_ROWS)), max(1, -(-n_anchors // PART_ANCHORS))

    near = _every_block(rows, anchors, blocks, parts, _positives(n_positives), POSITIVE)
    positives = _first(near, n_positives, ["anchor_id"], "positive_score", "positive_id")
    by_anchor = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _every_block(rows, anchors.join(by_anchor, "id"), blocks, parts, _negatives(n_negatives, shares), NEGATIVE)
    ranked = _first(found, n_negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""k-means for several numbers of clusters at once.

Every step scans the points once and moves the centres of all fits that have not
settled, so a sweep over many numbers of clusters costs about as many scans as its
slowest fit. The first centres come from a summary of bounded size. Only centres and
the summary reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY = 1000  # distinct points
STARTS = 3
# Means may differ by this much with the order in which points are added up.
ROUNDING = 1e-9


@dataclass
class Fit:
    centres: np.ndarray
    sizes: np.ndarray
    cost: float
    elapsed_ms: int


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres) ** 2).sum(axis=2)


def _smallest_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = None
    for batch in batches:
        if not len(batch):
            continue
        new = batch["hash"].to_numpy(), np.ones(len(batch), np.int64), _matrix(batch["point"])
        hashes, weights, points = new if kept is None else (np.concatenate(pair) for pair in zip(kept, new))
        hashes, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        totals = np.zeros(len(hashes), np.int64)
        np.add.at(totals, same, weights)
        kept = hashes[:SUMMARY], totals[:SUMMARY], points[first[:SUMMARY]]
    if kept is not None:
        yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(kept[1]), pa.array(kept[2].tolist())], ["hash", "weight", "point"])


def summary(points: DataFrame, col: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct points with the smallest hashes, and how often each occurs.

    Tasks count only what may still be among the smallest, yet their counts are exact; the
    summary does not depend on how the points are partitioned."""
    hashed = points.select(F.xxhash64(col).alias("hash"), F.col(col).alias("point"))
    parts = hashed.mapInArrow(_smallest_hashes, "hash long, weight long, point array<double>")
    rows = parts.groupBy("hash").agg(F.sum("weight").alias("weight"), F.min("point").alias("point")).orderBy("hash").limit(SUMMARY).collect()
    return np.array([r["point"] for r in rows], float), np.array([r["weight"] for r in rows], float)


def first_centres(points: np.ndarray, weights: np.ndarray, k: int, max_iter: int, seed: int) -> np.ndarray:
    """The best of a few weighted fits on the summary. Each starts from centres drawn far from one another."""
    best, least = points[:k], np.inf
    for start in range(STARTS):
        random = np.random.default_rng([seed, k, start])
        centres = points[[random.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = np.cumsum(_distances(points, centres).min(axis=1) * weights)
            centres = np.vstack([centres, points[np.searchsorted(far, random.random() * far[-1], side="right") % len(points)]])
        for _ in range(max_iter):
            member = _distances(points, centres).argmin(axis=1) == np.arange(k)[:, None]
            share = (member * weights).sum(axis=1, keepdims=True)
            moved = np.where(share > 0, (member * weights) @ points / np.maximum(share, 1), centres)
            if np.array_equal(moved, centres):
                break
            centres = moved
        cost = float(_distances(points, centres).min(axis=1) @ weights)
        if cost < least:
            best, least = centres, cost
    return best


def _scan(points: DataFrame, col: str, fits: dict[int, np.ndarray]) -> dict[int, list]:
    """For each fit its clusters that have points: size, mean, cost and farthest point."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch.column(0))
            for k, centres in fits.items():
                distances = _distances(rows, centres)
                nearest, distance = distances.argmin(axis=1), distances.min(axis=1)
                for cluster in np.unique(nearest):
                    mine = nearest == cluster
                    members, away = rows[mine], distance[mine]
                    farthest = away.max(), max(members[away == away.max()].tolist())
                    size, total, cost, known = found.get((k, cluster), (0, 0.0, 0.0, farthest))
                    found[k, cluster] = size + len(members), total + members.sum(axis=0), cost + away.sum(), max(known, farthest)
        rows = [
            {"k": k, "cluster": int(cluster), "size": size, "total": total.tolist(), "cost": cost, "distance": far[0], "point": far[1]}
            for (k, cluster), (size, total, cost, far) in found.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    vector = pa.list_(pa.float64())
    schema = pa.schema(
        [("k", pa.int32()), ("cluster", pa.int32()), ("size", pa.int64()), ("total", vector), ("cost", pa.float64()), ("distance", pa.float64()), ("point", vector)]
    )
    parts = points.select(col).mapInArrow(part, "k int, cluster int, size long, total array<double>, cost double, distance double, point array<double>")
    width = next(iter(fits.values())).shape[1]
    sums = parts.groupBy("k", "cluster").agg(
        F.sum("size").alias("size"),
        F.array(*[F.sum(F.get("total", F.lit(j))) for j in range(width)]).alias("total"),
        F.sum("cost").alias("cost"),
        F.max(F.struct("distance", "point")).alias("farthest"),
    )
    clusters = {k: [] for k in fits}
    for row in sums.orderBy("k", "cluster").collect():
        clusters[row["k"]].append(row)
    return clusters


def fit_all(points: DataFrame, ks: list[int], max_iter: int = 20, seed: int = 0, col: str = "features") -> dict[int, Fit]:
    """A fixed point of k-means for each of ``ks``: no centre moves by more than rounding.

    At most ``max_iter`` steps on the summary lead to the first centres. A cluster that runs
    empty takes the point farthest from its centre. There is no fit for a k above the number of
    distinct points. ``elapsed_ms`` is the time until a fit had settled, shared steps included."""
    began = time.perf_counter()
    points = points.select(col).persist()
    try:
        sample, weights = summary(points, col)
        distinct = len(np.unique(sample, axis=0)) if len(sample) else 0
        if max(ks, default=0) > SUMMARY:
            raise ValueError(f"at most {SUMMARY} clusters")
        fits = {k: first_centres(sample, weights, k, max_iter, seed) for k in ks if k <= distinct}
        settled = {}
        while fits:
            for k, clusters in _scan(points, col, fits).items():
                sizes = np.array([c["size"] for c in clusters])
                means = np.array([c["total"] for c in clusters]) / sizes[:, None]
                if len(means) < k:
                    fits[k] = np.vstack([means, max(c["farthest"] for c in clusters)["point"]])
                elif len(fits[k]) == k and np.allclose(means, fits[k], rtol=ROUNDING, atol=ROUNDING):
                    cost = float(sum(c["cost"] for c in clusters))
                    settled[k] = Fit(fits.pop(k), sizes, cost, int((time.perf_counter() - began) * 1000))
                else:
                    fits[k] = means
        return dict(sorted(settled.items()))
    finally:
        points.unpersist()

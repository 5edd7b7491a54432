"""Find stretches of words that repeat with a period, and keep one period of each.

A run is a stretch of at least twelve words, and of two periods, in which words one
period apart are equal and which no neighbouring word continues. Generated text and
broken pages often end in such loops.

Blocks of 2, 4, 8 and so on words are looked up in the words that follow them: the
sum of squared differences between the block and every place of the window comes from
one exact integer convolution, and a sum of 0 is an equal stretch. A run of period p
holds a whole block of about p/2 words whose copy stands one period on, so every run is
found at one of the sizes. Each distance found is then extended to both sides. Left out
first are blocks that cannot tell anything new: those with a word that does not return
within the window, and those deep inside a run that a smaller size has found.

The extension compares stretches by two checksums of 31 bits; a wrong answer has odds of
about one in 2**62 for each comparison.

Defined results: a null or empty text has no runs and stays empty; texts are returned with
one space between words; words of runs that overlap go if any run drops them; repeated
rows are treated one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.number_transform import MAX_SIZE, powers, squared_differences

MIN_WORDS = 12
BLOCK_BYTES = 4_000_000  # of text that is searched at once
CELLS = 2**20  # of a matrix that is transformed at once
CHECKSUM_PRIME, CHECKSUM_BASES = 2**31 - 1, (1_103_515_245, 214_013_269)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _until_next(words: np.ndarray) -> np.ndarray:
    """How many words on each word stands again; the largest number if it doesn't."""
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gaps = np.full(len(words), np.iinfo(np.int64).max)
    gaps[order[again]] = order[again + 1] - order[again]
    return gaps


def equal_places(words: np.ndarray, starts: np.ndarray, length: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the blocks of ``length`` words at ``starts`` stand again ``low`` to ``high`` words on, and at which distances."""
    padded = np.append(words, np.full(high + length, words.max() + 1))
    width = high - low + length
    found = [np.zeros((2, 0), np.int64)]
    rows = max(1, CELLS // width)
    for some in (starts[i : i + rows] for i in range(0, len(starts), rows)):
        blocks = padded[some[:, None] + np.arange(length)]
        windows = padded[some[:, None] + low + np.arange(width)]
        place, block = np.nonzero(squared_differences(blocks, windows).T == 0)
        at, distance = some[block], place + low
        # A block that follows a matching one at the same distance belongs to the same stretch.
        follows = (np.diff(distance) == 0) & (np.diff(at) == length)
        found.append(np.stack([at, distance])[:, np.append(True, ~follows)[: len(at)]])
    at, distance = np.concatenate(found, axis=1)
    return at, distance


def _inside(starts: np.ndarray, reach: int, known: np.ndarray) -> np.ndarray:
    """Whether a known run holds all of the ``reach`` words from each start."""
    known = known[np.argsort(known[:, 0])]
    furthest = np.append(0, np.maximum.accumulate(known[:, 0] + known[:, 1]))
    return furthest[np.searchsorted(known[:, 0], starts, side="right")] >= starts + reach


class _Checksums:
    """Compare stretches of ``words`` that are a distance apart."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.powers = [powers(base, self.n + 1, CHECKSUM_PRIME) for base in CHECKSUM_BASES]
        self.sums = [np.append(0, np.cumsum((words + 1) * p[:-1] % CHECKSUM_PRIME)) % CHECKSUM_PRIME for p in self.powers]

    def equal(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        same = np.ones(len(start), bool)
        for p, s in zip(self.powers, self.sums):
            here, there = s[end] - s[start], s[end + distance] - s[start + distance]
            same &= (here % CHECKSUM_PRIME * p[distance] - there) % CHECKSUM_PRIME == 0
        return same

    def reach(self, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (step 1) or before it (step -1) equal those ``distance`` on."""
        most = self.n - distance - at if step > 0 else at
        found = np.zeros(len(at), np.int64)
        size = 1 << int(most.max(initial=0)).bit_length()
        while size := size // 2:
            more = np.flatnonzero(found + size <= most)
            ends = at[more] + step * (found[more] + size)
            longer = self.equal(np.minimum(at[more], ends), np.maximum(at[more], ends), distance[more])
            found[more[longer]] += size
        return found


def runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run, by start and period; equal numbers stand for equal words."""
    gaps, checksums, found = _until_next(words), None, np.zeros((0, 3), np.int64)
    length, low, high = 2, 1, 6
    while length + low <= len(words):
        whole = len(words) // length
        starts = np.flatnonzero(gaps[: whole * length].reshape(whole, length).max(axis=1) <= high) * length
        # Inside a run of a period up to the block's length, a block finds nothing but multiples of that period.
        starts = starts[~_inside(starts, high + length, found[found[:, 2] <= length])]
        if len(starts):
            checksums = checksums or _Checksums(words)
            at, distance = equal_places(words, starts, length, low, high)
            start = at - checksums.reach(at, distance, -1)
            size = at + checksums.reach(at, distance, 1) + distance - start
            long_enough = size >= np.maximum(MIN_WORDS, 2 * distance)
            found = np.concatenate([found, np.stack([start, size, distance], axis=1)[long_enough]])
        length = min(2 * length, MAX_SIZE // 4)
        low, high = high + 1, high + 2 * length
    found = np.unique(found, axis=0)
    # A stretch also repeats with every multiple of its period: the smallest one counts.
    smallest = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _searched(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repetitions."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(words, "")
    words, row = words.filter(filled), row[filled.to_numpy(zero_copy_only=False)]
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    # One symbol of its own stands after every text, so that no run crosses over.
    joined = np.insert(codes, offsets[1:], len(codes) + np.arange(len(texts)))
    found = runs(joined)
    own = np.searchsorted(offsets[1:] + np.arange(len(texts)), found[:, 0], side="right")
    drops = np.zeros(len(joined) + 1, np.int64)
    np.add.at(drops, found[:, 0] + found[:, 2], 1)
    np.add.at(drops, found[:, 0] + found[:, 1], -1)
    kept = np.delete(np.cumsum(drops[:-1]) == 0, offsets[1:] + np.arange(len(texts)))
    left = np.append(0, np.cumsum(kept))[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))), " ")
    starts = found[:, 0] - offsets[own] - own
    structs = pa.StructArray.from_arrays([pa.array(starts), pa.array(found[:, 1]), pa.array(found[:, 2])], fields=list(RUN))
    ends = np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), structs), collapsed


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            found, collapsed = _searched(block["text"])
            yield pa.RecordBatch.from_arrays([block["doc_id"], found, collapsed], names=["doc_id", "runs", "collapsed"])


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of every text, and the text with one period of each."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_collapsed, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of the runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("least"), r["start"].alias("start"), r["period"].alias("period")))
    numbers = lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])
    lines = F.transform("runs", lambda r: F.concat(numbers(r), F.lit("\n")))
    found = collapsed_documents(docs).select("doc_id", "runs", F.array_min(ranked).alias("longest"), "collapsed")
    length, period = -F.col("longest.least"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * -longest.least div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

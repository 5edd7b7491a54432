"""Remove passages of 200 bytes or more that stand anywhere else in the corpus.

A suffix array of the whole corpus would sort every byte of it. Here only the
places where something repeats are sorted:

1. Every 200-byte string has an anchor, its 32-byte piece with the least hash.
   Equal strings have equal anchors at the same place. One scan notes each
   anchor with the stretch of text whose strings it serves, about one in 85 bytes.
2. Anchors that occur once are done: nothing around them repeats. Stretches that
   occur twice as a whole repeat in full.
3. What is left are the edges of repeated passages. Their stretches, one of each
   text, are sorted column by column (``suffix_columns``) next to those with the
   same anchor, and common prefixes of 200 bytes or more are repeats. Anchors with
   very many different stretches, which would not fit one task, have their
   strings counted by hash instead.
4. The repeats of each document are cut out of its bytes.

Defined results: null texts are empty; texts under 200 bytes lose nothing; rows
repeated with the same id and text repeat each other; when text is cut for
``without_repeated_passages``, characters that lose a byte go as a whole.
Rows are told apart by a 64-bit hash of id and text, and strings by 64-bit hashes
where they are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.staging import stored
from logflow.llm.suffix_columns import NO_SYMBOL, columns
from logflow.llm.superminhash import mixed
from logflow.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
PIECES = LENGTH - ANCHOR + 1
# Different stretches of one anchor that are sorted in one task.
GROUP_STRETCHES = 5_000
# Stretches sorted together: bounds a task's memory to some ten megabytes.
BLOCK_STRETCHES = 20_000

# Texts are scanned in parts of this many strings; places fit the low bits of a 64-bit number.
PART = 1 << 22
PLACE_BITS = np.uint64(24)
PLACE = np.uint64((1 << 24) - 1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

STRETCH = "row long, anchor long, stretch long, low long, high long, at long"


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hashes:
    """Hashes of any substrings of one text."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(16, len(text).bit_length())
        self.inverse = _powers(INVERSE, size)
        values = mixed(np.arange(1, 257, dtype=np.uint64))[text] * _powers(BASE, size)[: len(text)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def stretches(text: bytes) -> np.ndarray:
    """Rows of anchor hash, stretch hash, first and last string start, anchor start."""
    found = []
    for offset in range(0, len(text) - LENGTH + 1, PART):
        part = np.frombuffer(text, np.uint8, min(PART + LENGTH - 1, len(text) - offset), offset)
        hashes = Hashes(part)
        starts = np.arange(len(part) - ANCHOR + 1)
        pieces = hashes.of(starts, starts + ANCHOR)
        ranked = pieces >> PLACE_BITS << PLACE_BITS | starts.astype(np.uint64)
        # Least piece of each string, from running minima of blocks of PIECES places in both directions.
        blocks = np.append(ranked, np.full(-len(ranked) % PIECES, 2**64 - 1, np.uint64)).reshape(-1, PIECES)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - LENGTH + 1
        least = np.minimum(behind[:n], ahead[PIECES - 1 : PIECES - 1 + n])
        low = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        high = np.append(low[1:] - 1, n - 1)
        at = (least[low] & PLACE).astype(np.int64)
        whole = mixed(hashes.of(low, high + LENGTH) + (at - low).astype(np.uint64))
        found.append(np.stack([pieces[at].view(np.int64), whole.view(np.int64), low + offset, high + offset, at + offset]))
    return np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["anchor", "stretch", "low", "high", "at"]
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            part = batch.iloc[start : start + 1_000]
            found = [stretches(text or b"") for text in part["text"]]
            frame = pd.DataFrame(np.concatenate(found, axis=1).T, columns=names)
            frame.insert(0, "row", np.repeat(part["row"].to_numpy(), [f.shape[1] for f in found]))
            yield frame


def _edge_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (row, e["anchor"], e["low"], e["at"], e["single"], text[e["low"] : e["high"] + LENGTH])
            for row, text, edges in zip(batch["row"], batch["text"], batch["edges"])
            for e in edges
        ]
        yield pd.DataFrame(rows, columns=["row", "anchor", "low", "at", "single", "bytes"])


def repeated_starts(texts: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """Which 200-byte strings of the texts, aligned by anchor, stand in another one too (texts x columns)."""
    width = PIECES - 1 + LENGTH
    symbols = np.full((len(texts), width), NO_SYMBOL, np.int16)
    for row, text, anchor in zip(symbols, texts, anchors):
        first = PIECES - 1 - anchor
        row[first : first + len(text)] = np.frombuffer(text, np.uint8)
    repeated = np.zeros((len(texts), PIECES), bool)
    for column, order, common in columns(symbols):
        if column < PIECES:
            long = common >= LENGTH
            repeated[order, column] = long | np.append(long[1:], False)
    return repeated


def _repeats_of_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(block: pd.DataFrame) -> pd.DataFrame:
        anchors = (block["at"] - block["low"]).to_numpy()
        repeated = repeated_starts(list(block["bytes"]), anchors) & block["single"].to_numpy()[:, None]
        changes = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (which, first), (_, last) = np.nonzero(changes == 1), np.nonzero(changes == -1)
        shift = block["at"].to_numpy()[which] - (PIECES - 1)
        return pd.DataFrame({"row": block["row"].to_numpy()[which], "start": first + shift, "end": last - 1 + shift + LENGTH})

    # Rows come sorted by anchor: a block ends only where the anchor changes.
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held) >= BLOCK_STRETCHES:
            whole = held["anchor"] != held["anchor"].iloc[-1]
            yield found(held[whole].reset_index(drop=True))
            held = held[~whole]
    if held is not None and len(held):
        yield found(held.reset_index(drop=True))


def _strings_of_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, low, text, single in zip(batch["row"], batch["low"], batch["bytes"], batch["single"]):
            starts = np.arange(len(text) - LENGTH + 1)
            hashes = Hashes(np.frombuffer(text, np.uint8)).of(starts, starts + LENGTH)
            yield pd.DataFrame({"row": row, "start": starts + low, "string": hashes.view(np.int64), "single": single})


def repeats(texts: DataFrame) -> DataFrame:
    """``row, start, end`` of byte ranges of ``texts`` (row, text) that repeat; they may overlap."""
    places = stored(texts.mapInPandas(_stretches, STRETCH), "stretches")
    common = places.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(places.join(common, "anchor"), "shared_stretches")

    kinds = shared.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row", "low", "high", "at")).alias("one"))
    kinds = stored(kinds, "stretch_kinds")
    whole = shared.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
    whole = whole.select("row", F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end"))

    different = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    edges = kinds.join(different.select("anchor", "kinds"), "anchor").select(
        F.col("one.row").alias("row"),
        F.struct("anchor", "one.low", "one.high", "one.at", (F.col("n") == 1).alias("single"), "kinds").alias("edge"),
    )
    by_row = edges.groupBy("row").agg(F.collect_list("edge").alias("edges"))
    once = texts.join(by_row, "row").dropDuplicates(["row"])
    cut = stored(once.mapInPandas(_edge_texts, "row long, anchor long, low long, at long, single boolean, bytes binary"), "edges")
    large = different.where(F.col("kinds") > GROUP_STRETCHES).select("anchor")
    sorted_edges = cut.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    partly = sorted_edges.select(cut.columns).mapInPandas(_repeats_of_edges, "row long, start long, end long")
    strings = cut.join(large, "anchor", "left_semi").select(cut.columns)
    strings = strings.mapInPandas(_strings_of_edges, "row long, start long, string long, single boolean")
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    counted = strings.where("single").join(twice, "string", "left_semi").select("row", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(partly).union(counted)


def _kept(text: bytes, spans: list) -> tuple[bytes, list[list[int]]]:
    """What is left of a text, and the maximal ranges taken out."""
    removed: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], end)
        else:
            removed.append([start, end])
    cuts = [0, *[at for span in removed for at in span], len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), removed


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row")


def _with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns in ``doc``, the text's bytes and the ranges to remove."""
    texts = docs.select(_row_key(), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    spans = repeats(texts).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _row_key())
    return rows.join(stored(spans, "repeats"), "row", "left")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            text = text or b""
            kept, removed = _kept(text, [] if spans is None else spans)
            rows.append((doc_id, len(text), len(text) - len(kept), len(removed), hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what is left."""
    docs = _with_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    texts = docs.select("doc.doc_id", F.col("doc.text").cast("binary").alias("text"), "spans")
    return texts.mapInPandas(_digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; the other columns are unchanged."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = [t if s is None else _kept(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, spans)]
        return pd.Series(kept, dtype=object)

    rows = _with_repeats(docs)
    left = [cut("doc.text", "spans").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return rows.select(left)

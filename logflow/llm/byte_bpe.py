"""Byte-level BPE: texts to token ids and back.

Texts are cut by the vocabulary's split pattern, and each distinct piece is
encoded once. All pieces of a block that are new to a worker are merged
together: an inverted index leads from a merge's rank to every place, in any
piece, where its pair stands. The ranks are replayed in order, and a merge only
touches the index entries of its two neighbours. The ids equal those of an
encoder that takes each piece alone.

Ids are kept as packed little-endian unsigned 32-bit integers.

Defined results: a null text is encoded like an empty one, to no ids; any other
text decodes to exactly its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Texts are worked on in blocks of about this many characters, and a worker
# keeps at most this many pieces, so memory stays bounded.
BLOCK_CHARS = 1_000_000
MAX_KNOWN_PIECES = 300_000

NO_MERGE = 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every merge there is: the ids of two tokens, packed into one number, and the rank of their union.
        self.merges = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        byte_pairs = [ranks.get(bytes([a, b]), NO_MERGE) for a in range(256) for b in range(256)]
        self.byte_pairs = np.array(byte_pairs).reshape(256, 256)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def first_places(self, data: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """The inverted index at the start: for each merge of two bytes, where they stand inside a piece."""
        ranks = self.byte_pairs[data[:-1], data[1:]]
        ranks[ends[:-1] - 1] = NO_MERGE
        places = np.flatnonzero(ranks != NO_MERGE)
        places = places[np.argsort(ranks[places], kind="stable")]
        found, at = np.unique(ranks[places], return_index=True)
        return dict(zip(found.tolist(), (group.tolist() for group in np.split(places, at[1:]))))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces together by replaying the merges over all of them."""
        todo, coded = [], []
        for piece in pieces:
            data = piece.encode()
            if (whole := self.ranks.get(data)) is None:
                todo.append(piece)
                coded.append(data)
            else:
                self.known[piece] = whole.to_bytes(4, "little")
        if not todo:
            return

        data = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum([len(x) for x in coded])
        ids: list[int] = self.single[data].tolist()
        places = self.first_places(data, ends)
        # Links to the live neighbours in the same piece, -1 where it ends.
        links = np.arange(len(data))
        links[ends - 1] = -2
        after = (links + 1).tolist()
        links = np.arange(len(data))
        links[np.append(0, ends[:-1])] = 0
        before = (links - 1).tolist()

        queue = list(places)
        heapq.heapify(queue)
        rank_of = self.merges.get
        while queue:
            rank = heapq.heappop(queue)
            found = places.pop(rank, [])
            found.sort()
            for done, at in enumerate(found, 1):
                right, left = after[at], before[at]
                if right < 0 or ids[at] < 0 or rank_of(ids[at] << 32 | ids[right]) != rank:
                    continue  # an earlier merge took one of the two
                ids[at], ids[right] = rank, -1
                after[at] = following = after[right]
                lowest = rank
                if following >= 0:
                    before[following] = at
                    if (new := rank_of(rank << 32 | ids[following])) is not None:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heapq.heappush(queue, new)
                        lowest = min(lowest, new)
                if left >= 0 and (new := rank_of(ids[left] << 32 | rank)) is not None:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heapq.heappush(queue, new)
                    lowest = min(lowest, new)
                if lowest < rank and done < len(found):  # the new merge goes first
                    places[rank] = found[done:]
                    heapq.heappush(queue, rank)
                    break

        merged = np.array(ids, np.int64)
        live = merged >= 0
        packed = merged[live].astype("<u4").tobytes()
        counts = np.cumsum(live)[ends - 1] * 4
        start = 0
        for piece, end in zip(todo, counts.tolist()):
            self.known[piece] = packed[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        pieces = [self.split(text) if text else [] for text in texts]
        new = set().union(*pieces).difference(self.known)
        self.learn(new)
        known = self.known.__getitem__
        packed = [b"".join(map(known, found)) for found in pieces]
        if len(self.known) > MAX_KNOWN_PIECES:  # the frequent pieces came first and stay
            for piece in new:
                del self.known[piece]
        return packed

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I")))


def _blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


@lru_cache(maxsize=1)
def _worker_encoder(shared: Broadcast) -> PieceEncoder:
    """One encoder for all tasks that a worker runs for the same job, with the pieces it has learnt."""
    return PieceEncoder(shared.value)


def encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function that turns a text column into its packed ``ids`` and the bytes ``decoded`` from them."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = _worker_encoder(shared)
        for texts in batches:
            for block in _blocks(texts):
                ids = own.encode(block)
                yield pd.DataFrame({"ids": ids, "decoded": [own.decode(x) for x in ids]})

    return encode


def count_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with its columns in ``row``, the packed ``ids`` of its text and the bytes they decode to."""
    spark, ranks = docs.sparkSession, read_ranks(rank_file)
    coded = docs.select(F.struct(*docs.columns).alias("row"), encoder(spark, ranks)(docs["text"]).alias("coded"))
    return coded.select("row", "coded.*")


def token_digests(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_documents(docs, rank_file).select(
        "row.doc_id",
        count_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

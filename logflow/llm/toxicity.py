"""Score texts for toxicity by how well two zstandard dictionaries compress them.

One dictionary is trained on toxic and one on ordinary text. A text is cut into windows of
a few words, and each is compressed with either dictionary: a window that gets shorter with
the toxic one says something that toxic texts say. How many windows do so by how many bytes,
for the length of the text, gives the score; both thresholds are calibrated on the labelled texts.

The usual trainer fills a dictionary with what is frequent, and both kinds of text share that.
So a dictionary is trained here on what tells its texts from the others: beginnings of words,
chosen one after another, each for the texts that the earlier ones say little about. Copies of
one text thereby count little more than one text.

Learnt from are at most ``TRAINING_ROWS`` labelled texts, the ones with the least hashes of
their ids; a third of all ids is held out for measuring.

Defined results: null and empty texts are scored as texts without words; texts of any length are
read whole; repeated rows are scored one by one; without labels of both kinds every score is the
share of toxic texts among the labelled ones, or 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.quality_classifier import held_out
from logflow.llm.staging import stored
from logflow.sources.tables import read_table

TRAINING_ROWS = 12_000
CANDIDATES = 1_000  # word beginnings that a dictionary is chosen from
ENTRIES = 100  # in a dictionary
CERTAIN = 5  # standard errors between the shares of both kinds of text
LEAST_GAIN = 0.01  # share of its texts that an entry must still tell something about
LENGTHS = (5, 6, 7, 9)  # of word beginnings, with the space before
WINDOW_WORDS = 8
POWERS = (0.0, 0.25, 0.5, 0.75, 1.0)
QUANTILES = np.linspace(0, 1, 201)  # of densities that get a score of their own
MAX_ADVANTAGE = 12  # bytes; larger ones count as that
TOXIC_FROM = 0.7
END = b"\x00"  # after each entry, so that nothing matches across two
# Every window and dictionary starts with this, so that even one short match pays for a compressed block.
LEAD = b"\x01\x02\x03\x04\x05\x06\x07\x08\x0e\x0f\x10\x11\x12\x13\x14\x15\x16\x17\x18\x19\x1a\x1b\x1c\x1d\x1e\x1f"
PARAMETERS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 12,
    "hash_log": 11,
    "chain_log": 10,
    "search_log": 3,
    "min_match": 5,
    "write_content_size": False,
    "write_checksum": False,
}


def compressor(entries: Iterable[str]) -> zstandard.ZstdCompressor:
    """Compress with a dictionary of ``entries``, the best one first."""
    parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
    content = b"".join(entry.encode() + END for entry in reversed(list(entries))) + LEAD
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    weights: tuple[float, ...] = (0.0,) * (MAX_ADVANTAGE + 1)  # what a window tells that gains 0, 1, 2 and so on bytes
    power: float = 0.5  # how far long texts must say more
    densities: tuple[float, ...] = (0.0,)
    scores: tuple[float, ...] = (0.0,)


@lru_cache(maxsize=2)
def _compressors(toxic: tuple[str, ...], ordinary: tuple[str, ...]):
    return compressor(toxic).compress, compressor(ordinary).compress


def advantages(model: ToxicityModel, text: str | None) -> np.ndarray:
    """How many windows of the text gain 0, 1, 2 and so on bytes from the toxic dictionary."""
    toxic, ordinary = _compressors(model.toxic, model.ordinary)
    words = (text or "").lower().encode().split()
    found = np.zeros(MAX_ADVANTAGE + 1, np.int64)
    for window in zip_longest(*[iter(words)] * WINDOW_WORDS, fillvalue=b""):
        data = LEAD + b" " + b" ".join(window) + b" "
        gain = len(ordinary(data)) - len(toxic(data))
        found[min(max(gain, 0), MAX_ADVANTAGE)] += 1
    return found


def density(found: np.ndarray, weights: np.ndarray, power: float) -> np.ndarray:
    """How much the windows tell, for the length of the text."""
    return found @ weights / (found.sum(axis=-1) + 4) ** power


def score(model: ToxicityModel, texts: Iterable[str | None]) -> np.ndarray:
    found = np.array([advantages(model, text) for text in texts]).reshape(-1, MAX_ADVANTAGE + 1)
    return np.interp(density(found, np.array(model.weights), model.power), model.densities, model.scores)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest values that never fall: neighbours in the wrong order share their mean."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def calibrated(model: ToxicityModel, found: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """``model`` with weights for the bytes gained, and the score of each density, from labelled texts."""
    windows = [found[toxic == label].sum(axis=0) + 0.5 for label in (0, 1)]
    weights = np.log(windows[1] / windows[1].sum()) - np.log(windows[0] / windows[0].sum())
    weights = np.maximum(0, rising(weights, windows[0] + windows[1]))
    best = None
    for power in POWERS:
        found_density = density(found, weights, power)
        values, place = np.unique(np.searchsorted(np.unique(np.quantile(found_density, QUANTILES)), found_density), return_inverse=True)
        texts = np.bincount(place)
        scores = rising(np.bincount(place, toxic) / texts, texts)
        missed = ((scores[place] - toxic) ** 2).mean()
        if best is None or missed < best[0]:
            best = missed, power, np.bincount(place, found_density) / texts, scores
    return replace(model, weights=tuple(weights), power=best[1], densities=tuple(best[2]), scores=tuple(best[3]))


def telling_entries(own: np.ndarray, other: np.ndarray, names: list[str], entries: int = ENTRIES) -> tuple[str, ...]:
    """Columns that are set in rows of ``own`` but seldom in those of ``other``, the most telling first."""
    share, others = own.mean(axis=0), other.mean(axis=0)
    pooled = (share * len(own) + others * len(other) + 1) / (len(own) + len(other) + 2)
    chance = np.sqrt(pooled * (1 - pooled) * (1 / len(own) + 1 / len(other)))
    sure = share - others > CERTAIN * chance
    weights, lengths = np.full(len(own), 1 / len(own)), np.array([len(name) for name in names]) * 1e-6
    chosen: list[str] = []
    while sure.any() and len(chosen) < entries:
        gains = np.where(sure, weights @ own - others + lengths, 0)
        at = int(gains.argmax())
        if gains[at] < LEAST_GAIN:
            break
        chosen.append(names[at])
        sure &= [not names[at].startswith(name) for name in names]
        weights[own[:, at]] /= 2
    return tuple(chosen)


def word_beginnings(text: Column) -> Column:
    """The different beginnings of the words of a text, each with a space before it."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"))
    begun = F.transform(words, lambda w: F.array(*[F.substring(F.concat(F.lit(" "), w, F.lit(" ")), 1, n) for n in LENGTHS]))
    return F.filter(F.array_distinct(F.flatten(begun)), lambda b: F.length(b) >= LENGTHS[0])


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``toxic, text`` of at most ``rows`` labelled documents that are not held out, each text once."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").dropDuplicates(), "labelled_texts")


def toxicity_model(texts: DataFrame) -> ToxicityModel:
    """Dictionaries and thresholds from ``toxic, text``."""
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel((), (), scores=(float(max(sizes, default=0)),))
    shares = {label: F.count_if(F.col("toxic") == label) / n for label, n in sizes.items()}
    words = texts.select("toxic", F.explode(word_beginnings(F.col("text"))).alias("word"))
    counted = stored(words.groupBy("word").agg((shares[1] - shares[0]).alias("more")), "word_shares")
    likely = [[r["word"] for r in counted.orderBy(order, "word").limit(CANDIDATES).collect()] for order in (F.desc("more"), F.asc("more"))]
    both = [*dict.fromkeys(likely[0] + likely[1])]
    place = {word: i for i, word in enumerate(both)}

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((len(batch), len(both)), bool)
            for row, some in zip(table, batch["held"]):
                row[[place[word] for word in some]] = True
            yield pd.DataFrame({"toxic": batch["toxic"], "held": [row.tobytes() for row in np.packbits(table, axis=1)]})

    words_held = texts.select("toxic", F.array_intersect(word_beginnings(F.col("text")), F.lit(both)).alias("held"))
    held = words_held.mapInPandas(packed, "toxic int, held binary").toPandas()
    bits = np.frombuffer(b"".join(held["held"]), np.uint8).reshape(len(held), -1)
    table = np.unpackbits(bits, axis=1, count=len(both)).astype(bool)
    toxic = (held["toxic"] == 1).to_numpy()
    model = ToxicityModel(telling_entries(table[toxic], table[~toxic], both), telling_entries(table[~toxic], table[toxic], both))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [advantages(model, text) for text in batch["text"]]})

    found = texts.mapInPandas(measured, "toxic int, found array<long>").toPandas()
    return calibrated(model, np.array(found["found"].tolist()), found["toxic"].to_numpy(float))


def scored_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score(model, batch["text"])})

    scores = docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base, "documents")
    return scored_documents(docs, toxicity_model(labelled_texts(docs, read_table(spark, base, "labels"))))

"""Score documents for quality with boosted trees over text statistics.

Only numbers taken from the text itself are inputs: lengths, and shares of
symbols, repeated words, repeated lines and capitals. They are computed for all
documents in one scan and stored. The trees are fitted on at most
``TRAINING_ROWS`` labelled documents, the ones with the least hashes of their ids,
and a third of all ids is held out for measuring.

Defined results: null and empty texts are scored like any other, as texts
without words; rows without an id are never learnt from and not held out;
without labels every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.boosted_trees import BoostedTrees, fitted
from logflow.llm.quality_rules import shares, text_statistics
from logflow.llm.staging import stored
from logflow.sources.tables import read_table

TRAINING_ROWS = 50_000
N_INPUTS = 7


def held_out(doc_id: Column) -> Column:
    """Whether the document is kept for measuring, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _inputs(s: Column) -> Column:
    lengths = [F.log1p(s["n_words"]), s["n_words"] / F.greatest(s["n_lines"], F.lit(1))]
    return F.array(*[x.cast("double") for x in [*shares(s).values(), *lengths]])


def _rows(inputs: pd.Series) -> np.ndarray:
    return np.array(inputs.tolist(), float).reshape(len(inputs), N_INPUTS)


def document_inputs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the classifier's inputs for every document."""
    statistics = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    return stored(statistics.select("doc_id", _inputs(F.col("s")).alias("inputs")), "classifier_inputs")


def quality_model(inputs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted on labelled documents that are not held out."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = inputs.join(F.broadcast(chosen), "doc_id").select("inputs", "quality").limit(rows).toPandas()
    return fitted(_rows(found["inputs"]), found["quality"].to_numpy(float))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    inputs = document_inputs(docs)
    model = quality_model(inputs, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(score=model.score(_rows(batch["inputs"])))

    scores = inputs.mapInPandas(score, "doc_id long, score double")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    return scored_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"))

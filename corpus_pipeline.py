"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder of tables) and returns what is left of the
documents; its result is written before the next one starts, so a stage that
fails can start again from the last table. The last stage returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import byte_bpe, decontamination, near_duplicates, quality_rules, repeated_passages
from logflow.llm.staging import stored
from logflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good_documents(docs)


def first_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def own_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; ``n_chars`` follows the text."""
    left = repeated_passages.without_repeated_passages(docs)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not hold benchmark items."""
    return decontamination.drop_contaminated_documents(docs, read_table(spark, base, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed token ids of every document, and whether they decode to its exact text."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    coded = byte_bpe.encode_documents(docs, rank_file)
    exact = F.col("decoded") == F.coalesce("row.text", F.lit("")).cast("binary")
    return coded.select("row.doc_id", "row.lang", "row.source", byte_bpe.count_tokens(F.col("ids")).alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", first_copies),
    ("repeated passages", own_passages),
    ("benchmark decontamination", uncontaminated),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

"""Quality rules whose cutoffs follow the data.

A fixed cutoff ("at most 10 % symbols") is wrong for some language or some
source. Here every language and source gets its own cutoffs, read from
mergeable quantile sketches of the documents' statistics, and each document is
then held against the cutoffs of its group. Sources with few documents take
the merged sketch of their language, small languages that of the whole corpus.

Everything is built from SQL functions. The statistics are computed once and
stored in the shared work folder; the text is never shuffled.

Defined results: a null text has no words and fails; null languages and sources
form groups of their own; repeated rows are judged one by one and count once
each; an empty table gives an empty result; other columns, whatever their
names, pass through ``keep_good_documents`` untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.staging import stored
from logflow.operators.sizing import broadcast_if_small
from logflow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Items a sketch keeps: exact for groups with fewer documents, else ranks are
# right to about 0.3 %.
SKETCH_SIZE = 1024
# A group with fewer documents uses the sketch of the next wider group.
MIN_GROUP_DOCUMENTS = 200
# A document may lie this many spreads outside the middle half of its group.
FENCE = 3.0
# The statistics that are judged, and the least spread assumed for a group, so
# that a very even group does not reject ordinary documents.
LEAST_SPREAD = {
    "symbols_per_word": 0.05,
    "duplicate_line_share": 0.12,
    "repeated_word_share": 0.08,
    "upper_case_share": 0.04,
    "word_length": 0.6,
}
# Statistics of which too little is as bad as too much.
TWO_SIDED = ("word_length",)


def _with(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with the value computed once a row however often it is used."""
    return F.transform(F.array(value), build)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_SPACE)).otherwise(F.array().cast("array<string>"))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that stand at least twice in the text.

    Windows are compared by 64-bit hash. Most texts repeat none, which a count
    of distinct hashes shows; for the others, sorting puts equal windows side by
    side, and the gaps between their starts give the words covered.
    """

    def covered(hashes: Column) -> Column:
        found = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.aggregate(
            _with(found, starts),
            F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
            lambda seen, start: F.struct(
                (seen["covered"] + F.least(start - seen["last"], F.lit(3))).alias("covered"), start.alias("last")
            ),
            lambda seen: seen["covered"],
        )

    def starts(found: Column) -> Column:
        def same(w: Column, i: Column) -> Column:
            return F.get(found, i)["hash"].eqNullSafe(w["hash"])

        return F.sort_array(F.transform(F.filter(found, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["start"]))

    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """Struct of counts for one text, and the shares that the rules judge."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.coalesce(F.length(F.regexp_replace(text, NOT_SYMBOLS, "")), F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(_with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))
            .cast("long")
            .alias("n_dup_lines"),
            F.coalesce(_with(lines, F.size), F.lit(0)).alias("n_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.coalesce(F.length(F.regexp_replace(text, r"\P{Lu}+", "")), F.lit(0)).alias("n_upper"),
        )

    return _with(_words(text), counts)


def shares(s: Column) -> dict[str, Column]:
    n_words = F.greatest(s["n_words"], F.lit(1))
    return {
        "symbols_per_word": s["n_symbols"] / n_words,
        "duplicate_line_share": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
        "repeated_word_share": s["n_repeat_words"] / n_words,
        "upper_case_share": s["n_upper"] / F.greatest(s["word_chars"], F.lit(1)),
        "word_length": s["word_chars"] / n_words,
    }


def _base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


def _with_statistics(docs: DataFrame, carried: list[str]) -> DataFrame:
    row = F.struct(*[docs[c] for c in carried])
    s = docs.select(row.alias("row"), docs["lang"], docs["source"], text_statistics(docs["text"]).alias("s"))
    return stored(s.withColumn("share", F.struct(*[v.alias(k) for k, v in shares(F.col("s")).items()])), "quality_statistics")


def _cutoffs(sketches: DataFrame) -> DataFrame:
    """``fence`` per row of sketches: a struct of the lowest and highest value for each share."""

    def fence(name: str) -> Column:
        q = F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.25), F.lit(0.75)))
        reach = FENCE * F.greatest(q[1] - q[0], F.lit(LEAST_SPREAD[name]))
        low = q[0] - reach if name in TWO_SIDED else F.lit(None).cast("double")
        return F.struct(low.alias("low"), (q[1] + reach).alias("high")).alias(name)

    return sketches.withColumn("fence", F.struct(*[fence(name) for name in LEAST_SPREAD]))


def group_cutoffs(statistics: DataFrame) -> DataFrame:
    """Cutoffs for each language and source, from the documents that pass the base rules."""
    sketches = stored(
        statistics.where(~_base_failed(F.col("s")))
        .groupBy("lang", "source")
        .agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(F.col("share")[name], F.lit(SKETCH_SIZE)).alias(name) for name in LEAST_SPREAD],
        ),
        "quality_sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(name) for name in LEAST_SPREAD]]
    languages = sketches.groupBy("lang").agg(*merged)
    whole = _cutoffs(languages.agg(*merged).where("n > 0")).select("fence")
    enough = F.col("n") >= MIN_GROUP_DOCUMENTS
    by_source = _cutoffs(sketches).select("lang", "source", F.when(enough, F.col("fence")).alias("own"))
    by_language = _cutoffs(languages).select(F.col("lang").alias("l"), F.when(enough, F.col("fence")).alias("wider"))
    found = by_source.join(by_language, F.col("lang").eqNullSafe(F.col("l")), "left")
    if (widest := whole.first()) is not None:
        limits = {name: widest["fence"][name] for name in LEAST_SPREAD}
        ends = {n: [F.lit(x[end]).cast("double").alias(end) for end in ("low", "high")] for n, x in limits.items()}
        everywhere = F.struct(*[F.struct(*pair).alias(n) for n, pair in ends.items()])
        return found.select("lang", "source", F.coalesce("own", "wider", everywhere).alias("fence"))
    return found.select("lang", "source", F.coalesce("own", "wider").alias("fence"))


def judged_documents(docs: DataFrame, carried: list[str]) -> DataFrame:
    """One row per document: the carried columns as ``row``, its statistics ``s``,
    ``base_failed``, ``failed_rules`` and ``kept``."""
    judged = _with_statistics(docs, carried)
    cutoffs = broadcast_if_small(stored(group_cutoffs(judged), "quality_cutoffs").toDF("group_lang", "group_source", "fence"))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    outside = [
        F.when((F.col("share")[name] > F.col("fence")[name]["high"]) | (F.col("share")[name] < F.col("fence")[name]["low"]), name)
        for name in LEAST_SPREAD
    ]
    return (
        judged.join(cutoffs, same_group, "left")
        .withColumn("base_failed", _base_failed(F.col("s")))
        .withColumn("failed_rules", F.concat_ws(",", *outside))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") == ""))
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict for every document: which fail the base rules and
    which stand outside what is usual for their language and source."""
    judged = judged_documents(read_table(spark, base, "documents"), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *[F.col("s")[c].alias(c) for c in counts], "base_failed", "kept", "failed_rules")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged."""
    return judged_documents(docs, docs.columns).where("kept").select("row.*")

"""Find benchmark items inside documents, word for word.

An item is cut into windows of 13 consecutive words. A document holds a window
only if it holds every four-word shingle of it, so the rarest shingle alone, the
window's prefix, has to match before anything else is looked at:

1. one scan of the corpus finds every place of a shingle that occurs in the
   benchmark; these places are stored, a row per document;
2. their counts order the shingles of each window by rarity;
3. places of a window's rarest shingle are joined with it, bounded by position
   and length, and the neighbouring places must then be exactly the window's.

Shingles are compared by 64-bit hash; a window of 13 words has ten overlapping
ones that must all agree. Only SQL functions are used and texts are never
shuffled.

Defined results: null and empty texts have no words and are clean; null and
wordless items match nothing; items without an id are listed under an empty one;
repeated rows (same id and text) give one row; other columns pass through
``drop_contaminated_documents`` untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.staging import stored
from logflow.operators.sizing import broadcast_if_small
from logflow.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay. Pure ASCII text takes the fast built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def shingles(words: Column, width: int) -> Column:
    """Hash of each run of ``width`` words, by start."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, width)]),
    )


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows: ``n`` words, shingle ``width``, the ``hashes`` of its shingles and the items holding it."""
    words = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("words"))
    n = F.size("words")
    hashes = F.when(n >= SHINGLE_WORDS, shingles(F.col("words"), SHINGLE_WORDS))
    for width in range(1, SHINGLE_WORDS):
        hashes = hashes.when(n == width, shingles(F.col("words"), width))
    return (
        windows.groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select("items", n.alias("n"), F.least(n, F.lit(SHINGLE_WORDS)).alias("width"), hashes.alias("hashes"))
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def shingle_places(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row per document: its number of words and the sorted places of benchmark shingles.

    Each document also sends one mark of its own through the join, at index 0, so
    that documents without any such place are counted in the same scan.
    """
    wanted = windows.select(F.explode("hashes").alias("wanted")).distinct()
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    words = docs.select(_document_key(), words_of(docs["text"]).alias("words"))
    tokens = F.concat(F.array(F.xxhash64("key")), *[shingles(F.col("words"), w) for w in widths])
    exploded = words.select("key", F.size("words").alias("n_words"), F.posexplode(tokens).alias("index", "hash"))

    def place(width: int) -> Column:
        """The place of a token, if its index lies at or behind the first one of this width."""
        before = sum((F.greatest(F.col("n_words") - (w - 1), F.lit(0)) for w in widths if w < width), F.lit(1))
        found = F.struct(F.lit(width).alias("width"), (F.col("index") - before).alias("start"), F.col("hash"))
        return F.when(F.col("index") >= before, found)

    places = F.coalesce(*[place(w) for w in reversed(widths or [SHINGLE_WORDS])])
    return (
        exploded.join(broadcast_if_small(wanted), F.col("hash") == F.col("wanted"), "left")
        .where(F.col("wanted").isNotNull() | (F.col("index") == 0))
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(places)).alias("places"))
    )


def _with_rarest_shingle(windows: DataFrame, places: DataFrame) -> DataFrame:
    """Each window that can occur, with its rarest shingle (``prefix``) and where in the window it stands."""
    counts = places.select(F.explode("places.hash").alias("hash")).groupBy("hash").agg(F.count("*").alias("places"))
    tokens = windows.select(F.xxhash64("hashes").alias("window"), F.posexplode("hashes").alias("offset", "hash"))
    rarest = (
        tokens.join(counts, "hash", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "hash", "offset")).alias("rarest"))
        .where("rarest.places > 0")
    )
    return (
        windows.withColumn("window", F.xxhash64("hashes"))
        .join(rarest, "window")
        .select("items", "n", "width", "hashes", F.col("rarest.hash").alias("prefix"), F.col("rarest.offset").alias("offset"))
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document ``key``: n_words, n_hit, the sorted ids of the items found and the verdict."""
    windows = stored(benchmark_windows(items), "benchmark_windows")
    places = stored(shingle_places(docs, windows), "benchmark_places")

    # Each place travels with its neighbours, as many as a window can reach, and not with the whole list.
    reach = WINDOW_WORDS
    near = F.transform(
        "places",
        lambda p, i: F.struct(
            p.alias("place"),
            F.least(i, F.lit(reach)).alias("own"),
            F.slice("places", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near"),
        ),
    )
    first = F.col("own") - F.col("offset")
    run = F.slice("near", F.greatest(first, F.lit(0)) + 1, F.size("hashes"))
    start = F.col("place.start") - F.col("offset")
    hits = (
        places.select("key", "n_words", F.inline(near))
        .join(broadcast_if_small(_with_rarest_shingle(windows, places)), F.col("place.hash") == F.col("prefix"))
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")) & (first >= 0))
        .where((run["hash"] == F.col("hashes")) & (F.get(run, F.lit(0))["start"] == start))
        .where(F.element_at(run, -1)["start"] == start + F.size("hashes") - 1)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("n")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    n_hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["hit"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], seen["end"]).alias("end"),
        ),
        lambda seen: seen["hit"],
    )
    found = hits.select(F.col("key").alias("hit_key"), n_hit.cast("long").alias("hit"), F.col("items").alias("found"))
    return (
        places.select("key", F.col("n_words").cast("long").alias("n_words"))
        .join(found, F.col("key").eqNullSafe(F.col("hit_key")), "left")
        .select(
            "key",
            "n_words",
            F.coalesce("hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("found", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))
    )


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    bad = stored(contamination(docs, items).where("contaminated").select(F.col("key").alias("bad")), "contaminated")
    rows = docs.select(F.struct(*docs.columns).alias("row"), _document_key())
    return rows.join(broadcast_if_small(bad), F.col("key").eqNullSafe(F.col("bad")), "left_anti").select("row.*")

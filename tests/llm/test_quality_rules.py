"""Quality rules against a plain Python count and exact quartiles."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logflow.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, kept string, fence int"
PROSE = " ".join(f"word{i} goes on" for i in range(40))


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a a a a",
    "a b c a b c x a b",
    "no break stays one word \U0001f600 é",
    "line\nline\n\n \n line\nline",
    "# a | b <c> $5 & 100% * \x1f\x7f",
    "x " * 30_000,
    PROSE,
]


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, None, None, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    rows = docs.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counted(TEXTS[r.doc_id]), TEXTS[r.doc_id]


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose from one source, and one whose every text holds many symbols."""
    rows = []
    for i in range(300):
        varied = " ".join(f"w{i}x{j % (17 + i % 5)}y{j}" for j in range(60 + i % 9))
        rows.append((i, varied, "en", "plain", "x", 1))
        rows.append((1000 + i, varied.replace(" ", " # "), "en", "tables", "x", 1))
    rows += [(5000, rows[0][1].replace(" ", " ### "), "en", "plain", "x", 1), (5001, None, None, None, None, None)]
    rows += [rows[0], (5002, rows[0][1], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_cutoffs_follow_the_source(corpus):
    kept = [r.doc_id for r in quality_rules.keep_good_documents(corpus).collect()]
    assert sorted(kept) == sorted([0, *range(300), *range(1000, 1300), 5002])


def test_other_columns_pass_through(corpus):
    good = quality_rules.keep_good_documents(corpus)
    assert good.columns == corpus.columns
    assert {r.kept for r in good.where("lang is not null").collect()} == {"x"}


def test_empty_table(spark):
    assert quality_rules.keep_good_documents(spark.createDataFrame([], SCHEMA)).count() == 0

"""Periodic runs against a search over all stretches, and the convolution against plain sums."""

import hashlib
import random

import numpy as np
import pytest

from logflow.llm import periodic_runs as pr
from logflow.llm.number_transform import PRIME, inverse, squared_differences, transform


def test_convolution_is_exact():
    rng = np.random.default_rng(4)
    rows = rng.integers(0, PRIME, (3, 64))
    assert (inverse(transform(rows)) == rows).all()
    blocks, windows = rng.integers(0, 3, (5, 4)), rng.integers(0, 3, (5, 13))
    expected = [[sum((int(b) - int(w)) ** 2 for b, w in zip(block, window[d:])) for d in range(10)] for block, window in zip(blocks, windows)]
    assert squared_differences(blocks, windows).tolist() == expected


def brute_force(words):
    """``start, length, period`` of every run, from the equal pairs at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "   ", "one", "a " * 11, "a " * 12, "a " * 5_000, " \t a\x0bb\x0c\r\n" * 40, "é\x1f ü\x1f " * 9, "ab c ab c " * 8]
    for alphabet in (1, 2, 3, 30):
        for _ in range(40):
            unit = [str(rng.randrange(alphabet)) for _ in range(rng.randint(1, 40))]
            words = [str(rng.randrange(alphabet)) for _ in range(rng.randint(0, 60))] + unit * rng.randint(1, 6) + unit[: rng.randint(0, len(unit))]
            texts.append(" ".join(words + [str(rng.randrange(alphabet)) for _ in range(rng.randint(0, 60))]))
    nested = ("x " * 20 + "y ") * 15
    return texts + [nested, nested + "z " + nested, " ".join(str(i % 700) for i in range(2_000))]


def test_runs_and_collapsed_texts(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(2)
    found = {r.doc_id: r for r in pr.run_digests(docs).collect()}
    spans = {r.doc_id: r for r in pr.collapsed_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force(words)
        assert [tuple(r) for r in spans[i].runs] == runs, text
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = b" ".join(w for at, w in enumerate(words) if at not in dropped)
        assert spans[i].collapsed.encode() == kept
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        expected = (i, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None)
        assert tuple(found[i]) == (*expected, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("alphabet", [1, 2, 4])
def test_short_blocks_for_long_periods(monkeypatch, alphabet):
    monkeypatch.setattr(pr, "MAX_SIZE", 32)
    monkeypatch.setattr(pr, "CELLS", 100)
    rng = np.random.default_rng(alphabet)
    for n in (0, 1, 13, 90, 200):
        words = np.concatenate([rng.integers(0, alphabet, n)] * 3 + [rng.integers(0, alphabet, 7)])
        assert [tuple(r) for r in pr.runs(words).tolist()] == brute_force(words.tolist())


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "cc by " * 800_000), (1, "cc by " * 800_000), (None, None)], "doc_id long, text string")
    assert sorted(map(str, pr.run_digests(docs).select("n_runs", "length", "period").collect())) == [
        "Row(n_runs=0, length=None, period=None)",
        "Row(n_runs=1, length=1600000, period=2)",
        "Row(n_runs=1, length=1600000, period=2)",
    ]
    assert pr.run_digests(docs.limit(0)).count() == 0

"""Repeated passages against a table of every 200-byte string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from logflow.llm import repeated_passages as rp
from logflow.llm.suffix_columns import columns

SCHEMA = "doc_id long, text string, row string, spans int"


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        hit = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                hit[i : i + 200] = True
        kept = bytes(b for b, h in zip(d, hit) if not h)
        out.append((len(d), int(hit.sum()), int((np.diff(np.pad(hit, 1).astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))
    passages = [prose(60) for _ in range(4)]
    texts = [None, "", "short", prose(80), "z" * 3_000, "z" * 199, "ab" * 700 + prose(50)]
    texts += ["dup " * 60 + prose(30), passages[0], passages[0]]
    texts += [prose(rng.randint(0, 40)) + rng.choice(passages)[rng.randint(0, 90) :] + prose(rng.randint(0, 40)) for _ in range(60)]
    template = prose(120).split()
    for _ in range(40):
        copy = list(template)
        copy[rng.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("limits", [(rp.GROUP_STRETCHES, rp.BLOCK_STRETCHES), (8, 30)])
def test_matches_a_table_of_all_strings(spark, monkeypatch, limits):
    monkeypatch.setattr(rp, "GROUP_STRETCHES", limits[0])
    monkeypatch.setattr(rp, "BLOCK_STRETCHES", limits[1])
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = rp._with_repeats(docs).select("doc.doc_id", "doc.text", "spans").collect()
    found = {}
    for r in rows:
        data = (r.text or "").encode()
        kept, removed = rp._kept(data, r.spans or [])
        found[r.doc_id] = (len(data), len(data) - len(kept), len(removed), hashlib.sha256(kept).hexdigest())
    expected = dict(enumerate(brute_force(texts)))
    assert {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]} == {}


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é" * 150, "x", 1), (2, "é" * 150, "x", 1), (3, "stays", None, None), (None, None, None, None)], SCHEMA)
    left = rp.without_repeated_passages(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(
        map(str, spark.createDataFrame([(1, "", "x", 1), (2, "", "x", 1), (3, "stays", None, None), (None, None, None, None)], SCHEMA).collect())
    )
    assert rp.without_repeated_passages(docs.limit(0)).count() == 0


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(2)
    symbols = rng.integers(97, 99, (40, 12)).astype(np.int16)
    for column, order, common in columns(symbols):
        suffixes = [tuple(symbols[i, column:]) for i in order]
        assert suffixes == sorted(suffixes)
        for a, b, n in zip(suffixes, suffixes[1:], common[1:]):
            same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
            assert n == same

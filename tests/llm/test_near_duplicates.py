"""Groups of near copies against all pairs of full shingle sets."""

import random

import pytest

from logflow.llm import near_duplicates as nd
from logflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, component_id int"


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    out = [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two WORDS"), (6, "two words more"), (7, "É a"), (8, "é a"), (None, "two words")]
    template = [rng.choice(words) for _ in range(150)]
    for i in range(60):  # near copies on both sides of the threshold, some linked only through others
        copy = list(template)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(150)] = rng.choice(words)
        out.append((100 + i, " ".join(copy)))
    out += [(300 + i, out[12][1].upper()) for i in range(30)]
    out += [(400 + i, " ".join(rng.choice(words) for _ in range(rng.randint(5, 300)))) for i in range(60)]
    out += [(500, "again " * 20_000), (501, "again " * 9)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("block, bucket", [(nd.BLOCK_SHINGLES, nd.BUCKET_CLASSES), (1_500, 10)])
def test_groups_match_all_pairs(spark, rows, monkeypatch, block, bucket):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(nd, "BUCKET_CLASSES", bucket)
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in rows + rows[:3]], SCHEMA)
    found = nd.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows) + 3
    expected = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected

    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, root) in expected.items() if i == root} | {None}


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(100 + i, 99) for i in range(1, 50)]
    links = spark.createDataFrame(chain + star + star[:5] + [(7, 7)], "high long, low long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 99 for i in (99, *range(101, 150))}

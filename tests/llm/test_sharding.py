"""Even, stable placement of documents on shards."""

from collections import Counter

import pytest

from logflow.llm import sharding

SCHEMA = "doc_id long, text string, shard int, slot string"


def test_slots_are_even_and_mostly_stay():
    shards = sharding.shard_names(20)
    table = sharding.lookup_table(shards)
    owned = Counter(table)
    assert set(owned) == set(shards) and max(owned.values()) - min(owned.values()) <= 1
    fewer = sharding.lookup_table([s for s in shards if s != "shard-00007"])
    moved = sum(a != b for a, b in zip(table, fewer) if a != "shard-00007")
    assert moved < 0.05 * len(table)
    with pytest.raises(ValueError):
        sharding.lookup_table([])


def test_documents_are_placed(spark, tmp_path):
    rows = [(i, f"text {i}", 1, "x") for i in range(2_000)] + [(None, f"no id {i}", None, None) for i in range(500)] + [(3, "text 3", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sharding.placed(docs, ["a", "b"], 101).collect()
    table = sharding.lookup_table(["a", "b"], 101)
    assert len(found) == len(rows) and all(table[r.slot] == r.shard for r in found)
    assert len({r.shard for r in found if r.row.doc_id == 3}) == 1
    assert {r.shard for r in found if r.row.doc_id is None} == {"a", "b"}
    assert sharding.placed(docs.limit(0), ["a"]).count() == 0

    sharding.write_shards(docs, str(tmp_path / "out"), ["a", "b"], files_per_shard=2)
    back = spark.read.parquet(str(tmp_path / "out")).select("row.*")
    assert back.columns == docs.columns and back.exceptAll(docs).isEmpty() and back.count() == len(rows)

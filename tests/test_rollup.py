"""Totals stay the same while outputs are merged."""

from logflow.streaming import rollup


def store(spark, root):
    return sorted((r.segment, r.word, r.n) for r in rollup.read_store(spark, root).collect())


def test_merging_keeps_totals(spark, tmp_path):
    rows = [("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 3), ("d3", "a", 4), ("d4", "c", 5)]
    root = str(tmp_path / "store")
    rollup.create_store(spark.createDataFrame(rows, "segment string, word string, n long"), root)
    assert store(spark, root) == sorted(rows)
    rollup.roll_up(spark, root, ["word"], "n", "d3")
    merged = [("d3", "a", 4), ("d4", "c", 5), ("merged", "a", 4), ("merged", "b", 2)]
    assert store(spark, root) == merged
    rollup.roll_up(spark, root, ["word"], "n", "d3")
    assert store(spark, root) == merged
    rollup.roll_up(spark, root, ["word"], "n", "d4")
    assert store(spark, root) == [("d4", "c", 5), ("merged", "a", 8), ("merged", "b", 2)]

"""Tables whose changes rewrite only the buckets they touch."""

import pytest
from pyspark.sql import functions as F

from logflow.operators import cells as c
from logflow.sources import bucketed


def _rows(spark, root):
    return {r.k: r.n for r in bucketed.read(spark, root).collect()}


def _add(rows, changes):
    return rows.unionByName(changes).groupBy("k").agg(F.sum("n").alias("n"))


def _files(root):
    return {str(p): p.stat().st_mtime_ns for p in root.glob("files/*/*/*.parquet")}


def test_a_change_leaves_other_buckets_in_place(spark, tmp_path):
    root = str(tmp_path)
    bucketed.create(spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(1).cast("long").alias("n")), root, ["k"])
    before, first = _files(tmp_path), bucketed._folders(spark, root)
    bucketed.change(root, spark.createDataFrame([("7", 5), ("new", 1)], "k string, n long"), ["k"], _add)
    now = bucketed._folders(spark, root)
    assert _rows(spark, root) == {str(i): 1 for i in range(200)} | {"7": 6, "new": 1}
    assert 1 <= sum(now[b] != first[b] for b in first) <= 2
    assert before.items() <= _files(tmp_path).items()


def test_a_change_that_breaks_off_does_not_count(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    changes = spark.createDataFrame([("a", 2), ("b", 3)], "k string, n long")
    bucketed.create(changes.limit(0), root, ["k"])
    assert _rows(spark, root) == {}

    def fail(*_):
        raise OSError("broken off for the test")

    with monkeypatch.context() as m:
        m.setattr(bucketed, "_record", fail)
        with pytest.raises(OSError):
            bucketed.change(root, changes, ["k"], _add, version=1)
    assert _rows(spark, root) == {}
    for _ in range(2):  # the second time it has been applied already
        bucketed.change(root, changes, ["k"], _add, version=1)
        assert _rows(spark, root) == {"a": 2, "b": 3}


def test_a_bucket_may_run_empty(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([("a", 2), (None, 3)], "k string, n long")
    bucketed.create(rows, root, ["k"], buckets=1)
    bucketed.change(root, rows, ["k"], lambda old, _: old.limit(0), buckets=1)
    assert bucketed.read(spark, root).columns == ["k", "n"] and _rows(spark, root) == {}


def test_edits_of_a_bucketed_cell_table_equal_those_of_the_whole_table(spark, sf_dir, tmp_path):
    from logflow.plans import cell_store
    from logflow.sources.tables import read_table

    cells, edits = read_table(spark, sf_dir, "usage_cells"), read_table(spark, sf_dir, "cell_edits")
    whole = c.apply_edits(cells, edits)
    stored = cell_store.cell_store_apply_edits(spark, sf_dir)
    assert stored.columns == whole.columns and stored.count() == whole.count()
    assert stored.exceptAll(whole).isEmpty()

"""Running totals from a snapshot equal sums over the whole history."""

import random

from logflow.streaming import running, sinks

COLUMNS = "hour string, key string, n long"


def _write(spark, root, batch_id, rows):
    running.write_running_totals(spark.createDataFrame(rows, COLUMNS), root, batch_id, ["hour"], ["key"], "n", "total")


def _read(spark, root):
    return {(r.hour, r.key): (r.n, r.total) for r in running.read_running_totals(spark, root, ["hour", "key"], ["n", "total"]).collect()}


def _expected(rows):
    return {
        (hour, key): (sum(n for h, k, n in rows if (h, k) == (hour, key)), sum(n for h, k, n in rows if k == key and h <= hour))
        for hour, key, _ in rows
    }


def test_totals_of_any_batches_equal_sums_over_all_rows(spark, tmp_path):
    rnd, root, seen = random.Random(4), str(tmp_path), []
    for batch_id in range(4):
        hours = [f"{max(0, 3 * batch_id + rnd.randint(-6, 2)):02}" for _ in range(12)]
        rows = [(hour, rnd.choice("abcde"), rnd.randint(1, 9)) for hour in hours]
        _write(spark, root, batch_id, rows)
        seen += rows
        assert _read(spark, root) == _expected(seen)
    _write(spark, root, 3, rows)  # run again after a failure
    assert _read(spark, root) == _expected(seen)


def test_earlier_batches_are_read_only_for_late_values(spark, tmp_path, monkeypatch):
    root, read = str(tmp_path), []
    real = sinks.read_batches
    monkeypatch.setattr(sinks, "read_batches", lambda spark, path: read.append(path) or real(spark, path))
    _write(spark, root, 0, [("01", "a", 1), ("05", "b", 1)])
    _write(spark, root, 1, [("02", "a", 1), ("03", "a", 1)])
    assert read == []
    _write(spark, root, 2, [("04", "b", 1)])
    assert len(read) == 1
    assert _read(spark, root) == {("01", "a"): (1, 1), ("02", "a"): (1, 2), ("03", "a"): (1, 3), ("04", "b"): (1, 1), ("05", "b"): (1, 2)}

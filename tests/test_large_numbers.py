"""Records with the largest numbers never fail a job; what does not fit is null."""

import datetime as dt

from pyspark.sql import functions as F

from logflow.operators import cells, usage
from logflow.streaming import sinks

MOST = 2**63 - 1
NOON = dt.datetime(2026, 11, 2, 12)


def visits(spark, *durations):
    rows = [(NOON, user, ms, NOON) for user, ms in durations]
    return spark.createDataFrame(rows, "ts timestamp, user_name string, duration_ms long, log_time timestamp")


def test_time_per_user(spark):
    valid = visits(spark, ("a", MOST), ("a", MOST), ("b", MOST), ("b", -5), ("c", 7))
    expected = {"a": None, "b": MOST - 5, "c": 7}
    for grain in ("hour", "day"):
        assert {r.user_name: r.duration_ms for r in usage.user_time(valid, grain).collect()} == expected
    both = usage.user_time_both_grains(valid).collect()
    assert len(both) == 6 and all(r.duration_ms == expected[r.user_name] for r in both)
    added = {r.row_key[-1]: r.added for r in usage.user_time_cells(valid).where("table_name = 'access-log-day'").collect()}
    assert added == expected
    assert {r.user_name: r.duration_ms for r in usage.sessions(valid).collect()} == expected


def test_totals_of_batches(spark):
    batches = spark.createDataFrame([("a", None), ("a", 1), ("b", MOST), ("b", 1), ("c", 1), ("c", 2)], "k string, n long")
    assert {r.k: r.n for r in sinks.counter_totals(batches, ["k"], "n").collect()} == {"a": None, "b": None, "c": 3}


def test_stored_counters(spark):
    most, one = MOST.to_bytes(8, "big"), (1).to_bytes(8, "big")
    rows = [("2026-11-02-10-a", "hour", most), ("2026-11-02-11-a", "hour", most), ("20261102-a", "day", one), ("2026-11-02-10-b\nc", "hour", one)]
    stored = spark.createDataFrame([(f"access-log-{t}", k, "feature", "time", v) for k, t, v in rows], "table_name string, row_key string, family string, qualifier string, cell_value binary")
    found = sorted(map(tuple, cells.unequal_totals(stored).collect()))
    assert found == [("20261102", "a", None, 1), ("20261102", "b\nc", 1, None)]
    assert cells.hourly_counter_report(stored).where(F.col("user_name") == "b\nc").count() == 1

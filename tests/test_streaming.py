"""Streaming jobs over small made-up folders: stream equals batch, replays and
restarts leave results unchanged."""

import os
import time

import pytest
from pyspark.sql import functions as F
from logflow.streaming import access_jobs as aj
from logflow.streaming import offset_jobs as oj
from logflow.streaming import sinks
from logflow.streaming.running import read_running_totals


def _drop(folder, name, lines, mtime):
    """Write a file elsewhere, then move it into the watched folder."""
    tmp = os.path.join(os.path.dirname(folder), "." + name)
    with open(tmp, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(tmp, (mtime, mtime))
    os.replace(tmp, os.path.join(folder, name))


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    out = str(tmp_path / "counters")
    delta = spark.createDataFrame([("w", 2)], "word string, n bigint")
    sinks.write_batch(delta, out, 0)
    sinks.write_batch(delta, out, 1)
    sinks.write_batch(delta, out, 1)  # batch 1 delivered again
    totals = sinks.counter_totals(sinks.read_batches(spark, out), ["word"], "n").collect()
    assert [(r.word, r.n) for r in totals] == [("w", 4)]


# Access lines of four batches; the last two arrived long before the others.
LATE = [("2026-11-20", 0), ("2026-11-20", 1), ("2026-11-02", 2), ("2026-11-01", 3)]


def _message_stream(spark, folder, rows, start=0):
    """One file, and so one batch, per group of (log day, offset) rows."""
    schema = "topic string, partition_id int, msg_offset bigint, log_time timestamp, msg_key binary, msg_value binary"
    for i, (day, offset) in enumerate(rows, start):
        line = f"1793577600000\t1000\t1.0.1.7\t1\t12\tu{offset % 2}\t5000\t1\tiOS".encode()
        part = spark.createDataFrame([("access", 0, offset, day, None, line)], "t string, p int, o bigint, d string, k binary, v binary")
        values = part.select("t", "p", "o", F.to_timestamp("d"), "k", "v").toDF(*[c.split()[0] for c in schema.split(", ")])
        values.coalesce(1).write.parquet(f"{folder}-{i}")
        os.makedirs(folder, exist_ok=True)
        name = next(n for n in os.listdir(f"{folder}-{i}") if n.endswith(".parquet"))
        os.utime(f"{folder}-{i}/{name}", (1_790_000_000 + i, 1_790_000_000 + i))
        os.replace(f"{folder}-{i}/{name}", f"{folder}/{i}.parquet")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_late_messages_always_count(spark, tmp_path):
    stream = _message_stream(spark, str(tmp_path / "log"), [*LATE, LATE[0]])
    blocks = spark.createDataFrame([(16777216, 33554431, "c|a|north|t|i")], "start_ip bigint, end_ip bigint, region_info string")

    def at(name):
        return str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")

    aj.usage_counters(stream, *at("usage"))
    counters = {(r.grain, r.user_name): r.duration_ms for r in aj.read_usage_counters(spark, at("usage")[0]).collect()}
    assert counters == {(g, u): 2000 for g in ("hour", "day") for u in ("u0", "u1")}
    aj.province_counts(stream, blocks, *at("counts"))
    assert [r.hits for r in aj.read_province_counts(spark, at("counts")[0]).collect()] == [4]
    aj.land_by_day(stream, *at("landed"))
    assert spark.read.json(at("landed")[0]).count() == 4
    aj.route_lines(stream, "iOS", *at("routes"))
    assert spark.read.parquet(at("routes")[0]).count() == 4
    aj.blocklist_filter(stream, spark.createDataFrame([("u1",)], "user_name string"), *at("passed"))
    assert sorted(r.msg_offset for r in spark.read.parquet(at("passed")[0]).collect()) == [0, 2]


def test_late_hours_change_the_totals_after_them(spark, tmp_path):
    blocks = spark.createDataFrame([(16777216, 33554431, "c|a|north|t|i")], "start_ip bigint, end_ip bigint, region_info string")
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    aj.province_counts_by_hour(_message_stream(spark, folder, [*LATE, LATE[0]]), blocks, out, str(tmp_path / "checkpoint"))
    found = read_running_totals(spark, out, ["batch_hour", "day", "province"], ["hits"]).collect()
    assert sorted((r.batch_hour, r.hits) for r in found) == [("2026-11-01-00", 1), ("2026-11-02-00", 2), ("2026-11-20-00", 4)]


def test_stored_counters_grow_once_and_across_a_restart(spark, tmp_path):
    ten, broken = (10).to_bytes(8, "big"), b"x"
    rows = [("access-log-day", "20261102-u0", ten), ("access-log-day", "20261102-u1", broken), ("access-log-hour", "other", ten)]
    cells = spark.createDataFrame(
        [(t, k, "feature", "time", v, None) for t, k, v in rows],
        "table_name string, row_key string, family string, qualifier string, cell_value binary, cell_ts timestamp",
    )
    folder, out, ck = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    aj.usage_store(_message_stream(spark, folder, [*LATE[:2], LATE[0]]), cells, out, ck)
    aj.usage_store(_message_stream(spark, folder, [LATE[2], LATE[1]], start=5), cells, out, ck)
    store = {r.row_key: bytes(r.cell_value) for r in aj.read_usage_store(spark, cells, out).collect()}
    day, hour = "20261102", "2026-11-02-00"
    assert store == {
        f"{day}-u0": (2010).to_bytes(8, "big"), f"{day}-u1": broken, "other": ten,
        f"{hour}-u0": (2000).to_bytes(8, "big"), f"{hour}-u1": (1000).to_bytes(8, "big"),
    }
    assert [(r.row_key, r.added) for r in spark.read.parquet(f"{out}/not_added").collect()] == [(f"{day}-u1", 1000)]


def test_resumed_group_counts_each_message_once(spark, tmp_path):
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    stored = spark.createDataFrame([("access", "g", 0, 1)], "topic string, groupid string, partitions int, next_offset bigint")
    stream = _message_stream(spark, folder, [*LATE, LATE[3], LATE[1]])
    oj.managed_hourly_usage(stream, stored, "g", out, str(tmp_path / "first"))
    assert sum(r.duration_ms for r in oj.read_hourly_usage(spark, out).collect()) == 3000
    stream = _message_stream(spark, folder, [("2026-11-21", 4)], start=9)
    oj.managed_hourly_usage(stream, stored, "g", out, str(tmp_path / "second"))
    assert sum(r.duration_ms for r in oj.read_hourly_usage(spark, out).collect()) == 4000
    positions = oj.current_positions(spark, stored, out)
    assert [r.next_offset for r in positions.collect()] == [5]
    assert oj.kafka_start_offsets(positions, "g", {"access": 2}) == '{"access": {"0": 5, "1": -2}}'


def test_sums_without_stored_offsets_do_not_count(spark, tmp_path, monkeypatch):
    """The first run breaks off between the two writes; a new checkpoint reads the batch again."""
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    stored = spark.createDataFrame([("access", "g", 0, 0)], "topic string, groupid string, partitions int, next_offset bigint")
    stream = _message_stream(spark, folder, LATE[:1])
    oj.managed_hourly_usage(stream, stored, "g", out, str(tmp_path / "first"))
    stream = _message_stream(spark, folder, LATE[1:3], start=5)

    def break_off(df, root, batch_id, write=sinks.write_batch):
        if "/offsets/" in root:
            raise ConnectionError("broken off before the offsets were stored")
        write(df, root, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_batch", break_off)
        with pytest.raises(Exception, match="broken off"):
            oj.managed_hourly_usage(stream, stored, "g", out, str(tmp_path / "second"))
    assert sum(r.duration_ms for r in oj.read_hourly_usage(spark, out).collect()) == 1000
    oj.managed_hourly_usage(stream, stored, "g", out, str(tmp_path / "third"))
    assert sum(r.duration_ms for r in oj.read_hourly_usage(spark, out).collect()) == 3000


def test_a_job_keeps_running(spark, tmp_path):
    folder, out = str(tmp_path / "log"), str(tmp_path / "out")
    query = aj.usage_counters(_message_stream(spark, folder, LATE[:1]), out, str(tmp_path / "checkpoint"), interval="1 second")
    try:
        query.processAllAvailable()
        _message_stream(spark, folder, LATE[1:2], start=5)
        query.processAllAvailable()
        assert query.isActive and aj.read_usage_counters(spark, out).where("grain = 'day'").count() == 2
    finally:
        query.stop()


def test_hourly_windows_are_emitted_once_when_final(spark, tmp_path):
    stream = _message_stream(spark, str(tmp_path / "log"), [*LATE, LATE[0]])
    shifted = stream.withColumn(
        "msg_value",
        # The last offset moves on by a day, which closes the first window.
        F.when(F.col("msg_offset") == 3, F.expr("replace(cast(msg_value as string), '1793577600000', '1793664000000')").cast("binary"))
        .otherwise(F.col("msg_value")),
    )
    blocks = spark.createDataFrame([(16777216, 33554431, "c|a|north|t|i")], "start_ip bigint, end_ip bigint, region_info string")
    out = str(tmp_path / "windows")
    aj.province_hourly_windows(shifted, blocks, out, str(tmp_path / "checkpoint"))
    assert [(r.province, r.hits) for r in spark.read.parquet(out).collect()] == [("north", 3)]

"""Positions already seen: ranges against plain sets, and the size of a stream's state."""

import numpy as np
from pyspark.sql import functions as F

from logflow.streaming import seen
from logflow.streaming.runner import for_each_batch


def test_ranges_equal_a_set():
    rng = np.random.default_rng(6)
    known, first, last = set(), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _ in range(60):
        new = rng.integers(0, 200, rng.integers(0, 12))
        assert seen.inside(new, first, last).tolist() == [x in known for x in new.tolist()]
        known |= set(new.tolist())
        first, last = seen.merged_ranges(np.append(first, new), np.append(last, new))
        covered = [x for a, b in zip(first.tolist(), last.tolist()) for x in range(a, b + 1)]
        assert covered == sorted(known) and (first[1:] > last[:-1] + 1).all()


def test_state_stays_small_and_copies_never_count(spark, tmp_path):
    """Ten batches of a log without gaps, each with copies of old and new messages."""
    folder, ck, schema = str(tmp_path / "log"), str(tmp_path / "ck"), "topic string, partition_id int, msg_offset long, body string"
    counted, sizes = [], []

    def batch(df, batch_id):
        counted.append((df.count(), df.select(F.sum("msg_offset")).first()[0]))

    for n in range(10):
        offsets = [*range(n * 300, n * 300 + 300), *range(max(0, n * 300 - 40), n * 300 + 9)]
        spark.createDataFrame([("t", p, o, f"{p}-{o}") for p in (0, 1) for o in offsets], schema).coalesce(1).write.mode("append").parquet(folder)
        for_each_batch(seen.first_deliveries(spark.readStream.schema(schema).parquet(folder), stretch=1_000), batch, ck)
        state = spark.read.format("statestore").load(ck)
        sizes.append((state.count(), state.select(F.max(F.size("value.groupState.first"))).first()[0]))
    assert counted == [(600, 2 * sum(range(n * 300, n * 300 + 300))) for n in range(10)]
    assert sizes[-1] == (6, 1)

"""State with the caller's own rule, across restarts and any cut of the input."""

import datetime as dt
import random

from logflow.streaming import access_jobs as aj
from logflow.streaming import keyed_state, staff_jobs


def stream_of(spark, folder, rows, schema):
    """A stream over ``folder`` after one more file with ``rows`` was dropped there."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_any_rule_survives_a_restart(spark, tmp_path):
    """The longest word that follows the alphabetically first one: no sum and no maximum."""

    def rule(known, rows):
        words = [*(known or ([],))[0], *rows["word"]]
        return (sorted(set(words))[:2],)

    folder, out, ck, schema = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"), "k int, word string"
    for rows in ([(1, "c"), (1, "b"), (None, "z")], [(1, "a"), (2, "x"), (1, "d")], [(None, "y")]):
        keyed_state.fold_by_key(stream_of(spark, folder, rows, schema), ["k"], "words array<string>", rule, out, ck)
    found = {r.k: r.words for r in keyed_state.read_folded(spark, out, "k int").collect()}
    assert found == {1: ["a", "b"], 2: ["x"], None: ["y", "z"]}


def test_late_days_join_streaks(spark, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "topic string, partition_id int, msg_offset long, msg_value binary"

    def visits(*days):
        rows = []
        for day in days:
            ms = int(dt.datetime(2026, 11, day, 23, tzinfo=dt.timezone.utc).timestamp() * 1000)
            rows.append(("access", 0, day, f"{ms}\t1000\t1.1.1.1\t1\t11\tu\t5000\t1\tiOS".encode()))
        return stream_of(spark, folder, rows, schema)

    expected = [(2, "2026-11-01", 2, "2026-11-06"), (6, "2026-11-01", 6, "2026-11-06"), (6, "2026-11-01", 1, "2026-11-20")]
    for days, streak in zip([(1, 2, 5, 6, 6), (4, 3, 2), (20,)], expected):
        aj.user_streaks(visits(*days), out, ck)
        assert [tuple(r) for r in aj.read_user_streaks(spark, out).collect()] == [("u", *streak)]


def test_leaders_for_any_cut_of_the_files(spark, tmp_path):
    rng = random.Random(9)
    rows = [(rng.choice([2025, 2026]), rng.choice(["x", "x ", None]), rng.randrange(9), rng.choice(["a", "b", None]), rng.choice([5, 6, None])) for _ in range(90)]
    expected = []
    for year, city in {row[:2] for row in rows}:
        own = {row[2:] for row in rows if row[:2] == (year, city) and row[4] is not None}
        first = sorted(own, key=lambda r: (-r[2], r[0], r[1] is not None, r[1] or ""))[:3]
        expected += [(year, city, rank + 1, *row) for rank, row in enumerate(first)]
    schema = "year int, city string, id int, name string, salary int"
    for cuts in ((90,), (7, 8, 40, 90)):
        folder, out, ck = (str(tmp_path / f"{x}{len(cuts)}") for x in ("in", "out", "ck"))
        for start, end in zip((0, *cuts), cuts):
            stream = stream_of(spark, folder, rows[start:end], schema)
        staff_jobs.top_paid_by_city(stream, out, ck)
        assert sorted(map(tuple, staff_jobs.read_top_paid(spark, out).collect()), key=str) == sorted(expected, key=str)

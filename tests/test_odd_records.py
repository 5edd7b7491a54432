"""One odd record neither fails a job nor distorts its result."""

from pyspark.sql import functions as F

from logflow.functions.access import parse_access, valid_access
from logflow.functions.vectors import parse_numbers
from logflow.operators.staff import salary_objects


def test_times_that_no_timestamp_holds(spark):
    line = "{}\t1000\t1.0.1.7\t1\t12\tu\t5000\t1\tiOS"
    rows = [("t", 0, i, line.format(ms).encode()) for i, ms in enumerate(["1793577600000", "12345678901234567", "-9223372036854775808"])]
    messages = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset long, msg_value binary")
    parsed = parse_access(messages, keep=["msg_offset"], fields=["start_ms", "ts"]).orderBy("msg_offset").collect()
    assert [(r.ts is None, r.error) for r in parsed] == [(False, None), (True, None), (True, None)]
    assert parsed[1].start_ms == 12345678901234567
    assert valid_access(messages, fields=["ts"], keep=["msg_offset"]).count() == 1


def test_numbers_too_large_are_not_finite(spark):
    row = spark.range(1).select(parse_numbers(F.array(*[F.lit(x) for x in ("1e999", "-1e999", "1e3", "NaN")])).alias("v")).first()
    assert row.v == [None, None, 1000.0, None]


def test_json_objects_of_any_shape(spark):
    deep = '{"a":' * 5_000 + "1" + "}" * 5_000
    bodies = [
        '{"name": "a}b{", "salary": 3800}{"name": "nested", "x": {"salary": 1, "y": {"z": [1, {"q": "]"}]}}, "salary": "3800"}',
        '{"name": "long", "text": "' + "x" * 1_000_000 + '", "salary": 3500.5}\n{"name": "deep", "x": ' + deep + ', "salary": 3900}',
        '{"name": "quote \\" }", "salary": 3100} {"name": "huge", "salary": 1e999} {"name": "flag", "salary": true} {"name": "cut", "sal',
        '{"name": "open {',
        None,
        "} ] [1, 2] {bad} {}",
    ]
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    found = {r.name: r.salary for r in salary_objects(docs).collect() if r.name}
    assert found == {"a}b{": 3800, "nested": None, "long": 3500.5, "deep": 3900, 'quote " }': 3100, "huge": None, "flag": None}

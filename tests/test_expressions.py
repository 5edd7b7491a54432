"""Column expressions on small made-up rows, including odd ones."""

from pyspark.sql import functions as F

from logflow.functions.access import parse_access
from logflow.functions.codec import be_int64
from logflow.functions.net import ipv4_to_long
from logflow.functions.text import line_tokens, split_tokens
from logflow.functions.vectors import first_argmax


def test_split_tokens_follows_java_split(spark):
    rows = [("a,,b,,",), ("",), (",,",), (" x,X,x",), ("a",), (",a",), ("é,😀,ﬁ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(split_tokens(F.col("s"))).collect()]
    assert got == [["a", "", "b"], [""], [], [" x", "X", "x"], ["a"], ["", "a"], ["é", "😀", "ﬁ"]]


def test_line_tokens_drop_one_trailing_cr(spark):
    df = spark.createDataFrame([("a,b\r",), ("a\r\r",), ("\r",)], "s string")
    got = [r[0] for r in df.select(line_tokens(F.col("s"))).collect()]
    assert got == [["a", "b"], ["a\r"], [""]]


def test_ipv4_to_long(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("300.12.7.1",), ("::1",), ("-",), ("1.2.3",), (None,)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [16909060, 4294967295, None, None, None, None, None]


def test_be_int64_signed_and_bad_lengths(spark):
    vals = [(25000).to_bytes(8, "big"), b"\xff" * 8, b"\x80" + b"\x00" * 7, b"\x7f" + b"\xff" * 7]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    assert [r[0] for r in df.select(be_int64(F.col("v"))).collect()] == [25000, -1, -(2**63), 2**63 - 1]
    odd = spark.createDataFrame([(bytes([0, 0, 1, 0]),), (b"12345",), (None,)], "v binary")
    assert [r[0] for r in odd.select(be_int64(F.col("v"))).collect()] == [None, None, None]


def test_first_argmax_prefers_lower_index(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([0.0, 1.0, 1.0],), ([0.2, 0.9, 0.1],)], "v array<double>")
    assert [r[0] for r in df.select(first_argmax(F.col("v"))).collect()] == [0, 1, 1]


# Made-up access lines covering the dirty shapes the parser must handle.
LINES = [
    b"1606829727740\t3000\t1.2.3.4\t5\t57\tu1\t5883\t1.1.1\tAndroid",
    b" 1606829727740 \t 3000\t1.2.3.4\t5\t57\t u1 \t5883\t1.1.1\tiOS\r",
    b"1606829727740\t3000\t1.2.3.4\t5\t57\tu1\t5883\t1.1.1\tiOS\tshare",
    b"88698\tnuelter\t2026-11-03 18:43:24",
    b"",
    None,
    b"1.6e12\t3000\t1.2.3.4\t5\t57\tu1\t5883\t1.1.1\tiOS",
    b"1606829727740\tx\t1.2.3.4\t5\t57\tu1\t5883\t1.1.1\tiOS",
    b"1606829727740\t3000\t1.2.3.4\t5\t57\t\t5883\t1.1.1\tiOS",
    b"1606829727740 3000 1.2.3.4\t5\t57\tu1\t5883\t1.1.1\tiOS",
    b"\xff\xfe\t3000\t1.2.3.4\t5\t57\tu1\t5883\t1.1.1\tiOS",
]


def test_parse_access_errors_and_trimming(spark):
    rows = [("t", 0, i, v) for i, v in enumerate(LINES)]
    df = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, msg_value binary")
    got = parse_access(df, keep=["msg_offset"]).orderBy("msg_offset").collect()
    errors = [r["error"] for r in got]
    assert errors == [None, None, None, "too_few_fields", "too_few_fields", "null_value", "bad_start",
                      "bad_duration", "empty_user", "too_few_fields", "bad_utf8"]
    assert got[1]["start_ms"] == 1606829727740 and got[1]["user_name"] == "u1" and got[1]["os"] == "iOS"
    assert str(got[0]["ts"]) == "2020-12-01 13:35:27.740000"
    assert got[3]["start_ms"] is None and got[3]["user_name"] is None

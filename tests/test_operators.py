"""Relational operators on small made-up tables."""

from pyspark.sql import functions as F

from logflow.operators import cells as c
from logflow.operators.blocks import validate_blocks
from logflow.operators.enrich import with_province
from logflow.operators.ranking import top_n_per_group
from logflow.operators.staff import parse_staff_lines, salary_band, salary_objects


def _blocks(spark):
    return spark.createDataFrame(
        [
            (65530, 65545, "c|0|Cross|x|isp"),  # crosses a /16 boundary
            (100, 200, "c|0|Four|x"),  # four parts: no province
            (300, 400, "c|0| Spaced |x|isp"),
        ],
        "start_ip bigint, end_ip bigint, region_info string",
    )


def test_province_range_join(spark):
    ips = spark.createDataFrame([("0.0.255.255",), ("0.1.0.5",), ("0.0.0.150",), ("0.0.1.50",), ("9.9.9.9",), ("bad",)], "ip string")
    got = dict(with_province(ips, _blocks(spark)).collect())
    assert got == {"0.0.255.255": "Cross", "0.1.0.5": "Cross", "0.0.0.150": "", "0.0.1.50": " Spaced ", "9.9.9.9": "", "bad": ""}


def test_range_join_is_a_hash_join(spark):
    ips = spark.createDataFrame([("1.2.3.4",)], "ip string")
    plan = with_province(ips, _blocks(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_validate_blocks(spark):
    blocks = spark.createDataFrame(
        [(1, 10, "a|b|c|d|e"), (5, 20, "a|b|c|d|e"), (30, 25, "a|b|c|d|e"), (40, 50, "a|b"), (60, 4294967296, "a|b|c|d|e"), (100, 200, "a|b|c|d|e")],
        "start_ip bigint, end_ip bigint, region_info string",
    )
    got = sorted((r.start_ip, r.issue) for r in validate_blocks(blocks).collect())
    assert got == [(1, "overlap"), (5, "overlap"), (30, "bad_bounds"), (40, "bad_region"), (60, "bad_bounds"), (60, "overlap"), (100, "overlap")]


def test_top_n_per_group_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("d", "b", 5), ("d", "a", 5), ("d", "c", 9), ("e", "z", 1)], "day string, k string, v int")
    got = top_n_per_group(df, ["day"], [F.desc("v"), F.asc("k")], 2).orderBy("day", "rank").collect()
    assert [(r.day, r.k, r.rank) for r in got] == [("d", "c", 1), ("d", "a", 2), ("e", "z", 1)]


def _cells(spark):
    return spark.createDataFrame(
        [("t", "r1", "f", "a", b"1"), ("t", "r1", "f", "b", b"2"), ("t", "r1", "g", "a", b"3"), ("t", "r2", "f", "a", b"4")],
        "table_name string, row_key string, family string, qualifier string, cell_value binary",
    ).withColumn("cell_ts", F.lit(None).cast("timestamp"))


def _edits(spark):
    rows = [
        (1, "t", "r1", "f", "a", b"x", "put"),
        (2, "t", "r1", "f", None, None, "delete"),  # family f of r1
        (3, "t", "r1", "f", "a", b"y", "put"),  # recreated after the delete
        (4, "t", "r2", None, None, None, "delete"),  # whole row
        (5, "t", "r3", "f", "a", b"z", "put"),  # new cell
        (6, "t", "r3", "f", "a", b"w", "put"),
    ]
    return spark.createDataFrame(rows, "edit_id bigint, table_name string, row_key string, family string, qualifier string, cell_value binary, op string").withColumn("cell_ts", F.lit(None).cast("timestamp"))


def _as_set(df):
    return {(r.row_key, r.family, r.qualifier, bytes(r.cell_value)) for r in df.collect()}


def test_apply_edits_in_log_order(spark):
    got = _as_set(c.apply_edits(_cells(spark), _edits(spark)))
    assert got == {("r1", "f", "a", b"y"), ("r1", "g", "a", b"3"), ("r3", "f", "a", b"w")}


def test_upsert_update_delete(spark):
    assert _as_set(c.upsert_cells(_cells(spark), _edits(spark))) == {
        ("r1", "f", "a", b"y"), ("r1", "f", "b", b"2"), ("r1", "g", "a", b"3"), ("r2", "f", "a", b"4"), ("r3", "f", "a", b"w")}
    assert _as_set(c.update_existing_cells(_cells(spark), _edits(spark))) == {
        ("r1", "f", "a", b"y"), ("r1", "f", "b", b"2"), ("r1", "g", "a", b"3"), ("r2", "f", "a", b"4")}
    assert _as_set(c.delete_cells(_cells(spark), _edits(spark))) == {("r1", "g", "a", b"3")}


def test_scan_cells_byte_order_and_pushdown(spark, tmp_path):
    path = str(tmp_path / "cells")
    _cells(spark).union(_cells(spark).withColumn("row_key", F.lit("10"))).union(
        _cells(spark).withColumn("row_key", F.lit("2"))).write.parquet(path)
    cells = spark.read.parquet(path)
    got = c.scan_cells(cells, "t", start="1", stop="2", family="f")
    assert {r.row_key for r in got.collect()} == {"10"}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "row_key" in plan


def test_staff_lines_parse(spark):
    lines = spark.createDataFrame(
        [("staff/year=2026/a.csv", "1,Ann  ,Oslo  ,3600"), ("staff/year=2026/a.csv", "2,Bo,Rome,n/a"),
         ("staff/year=2025/a.csv", "3,Cy,Nice,,extra"), ("staff/year=2025/a.csv", "  "), ("staff/year=2025/a.csv", "4,Di Ex,Bern,99999999999")],
        "path string, line string",
    )
    got = sorted(parse_staff_lines(lines).collect(), key=lambda r: r.id)
    assert [(r.year, r.id, r.name, r.city, r.salary) for r in got] == [
        (2026, 1, "Ann  ", "Oslo  ", 3600), (2026, 2, "Bo", "Rome", None), (2025, 3, "Cy", "Nice", None), (2025, 4, "Di Ex", "Bern", None)]


def test_salary_objects_and_band(spark):
    body = '{"name": "A", "salary": 3500}\n{\n  "name": "B",\n  "salary": 4000\n}\n{"name": "C", "salary": "3800"}\n' \
           '{"name": "D", "salary": null}\n{"name": "E", "salary": 3999.5, "dept": {"code": 6}}\n{"name": "F", "salary": 3000}\n{"name": "G", "sal'
    docs = spark.createDataFrame([("p", body)], "path string, body string")
    right = {(r.name, r.salary) for r in salary_band(salary_objects(docs), 3000, 4000, "right").collect()}
    assert right == {("A", 3500.0), ("B", 4000.0), ("E", 3999.5)}
    open_ = {r.name for r in salary_band(salary_objects(docs), 3000, 4000, "open").collect()}
    assert open_ == {"A", "E"}

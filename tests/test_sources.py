"""Readers of text and JSON files, and the console sink."""

import json

import pandas as pd

from logflow.sources import files
from logflow.sources.tables import stream_table
from logflow.streaming import sinks
from logflow.streaming.runner import run_available


def test_text_and_json_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\r\n\n")
    assert files.scan_text(spark, str(tmp_path / "a.txt")).count() == 3
    (tmp_path / "b.json").write_text("\n".join(json.dumps({"name": n, "salary": s}) for n, s in [("x", 1), ("y", 2)]))
    assert files.scan_json(spark, str(tmp_path / "b.json"), "name string, salary double").count() == 2
    (tmp_path / "c.json").write_text('{"name": "a}", "salary": 3500}{"name": "b", "salary": {"no": 1}}{"cut')
    found = files.scan_concatenated_json(spark, str(tmp_path / "c.json"), "name string, salary string").collect()
    assert [(r.name, r.salary) for r in found] == [("a}", "3500"), ("b", '{"no":1}')]


def test_console_sink(spark, capsys):
    sinks.console_sink()(spark.createDataFrame([("seen",)], "word string"), 3)
    shown = capsys.readouterr().out
    assert "batch 3" in shown and "seen" in shown


def test_a_table_streams_from_any_store(spark, tmp_path):
    (tmp_path / "tables").mkdir()
    pd.DataFrame({"n": [1, 2]}).to_parquet(tmp_path / "tables" / "t.parquet")
    spark.range(3).write.parquet(str(tmp_path / "tables" / "parts.parquet"))
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shelf.link./in", f"file://{tmp_path}/tables")
    for name, rows in (("t", 2), ("parts", 3)):
        out = str(tmp_path / name)
        run_available(stream_table(spark, "viewfs://shelf/in", name).writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{out}-checkpoint"))
        assert spark.read.parquet(out).count() == rows

"""Columns and types taken from deliveries, and queries over named tables, on rows made up for the tests."""

import os

from pyspark.sql.types import StructType

from starline.functions.text import conform
from starline.plans.listening_reports import PLAYS_WITH_SUBTOTALS
from starline.sources import schemas
from starline.sources.files import query_views, read_csv, read_json_glob


def found(columns):
    return {r.column_name: (r.type, r.filled) for r in columns.collect()}


def test_json_columns(spark):
    lines = ['{"a": 1, "b": 1.0, "c": "1", "d": null, "e": 1}', '{"a": -7, "b": 2, "A": true, "e": 1e3}', '{"a": null, "g": 12345678901234567890}', "", None, '{"a": "cut', "[1]", "7", '{"f": {"x": 1}, "h": [1]}', "{}"]
    assert found(schemas.json_columns(spark.createDataFrame([(x,) for x in lines], "raw string"))) == {
        "a": ("bigint", 2), "b": ("double", 2), "c": ("string", 1), "d": ("string", 0), "e": ("double", 2), "A": ("string", 1), "g": ("double", 1), "f": ("string", 1), "h": ("string", 1)
    }


def test_csv_columns(spark):
    files = ['﻿a,b,"c d"\r\n1,"2,5",\r\n"3",x,\r\n', "a,b,e\n9223372036854775808,,1.5\n4,\"line\nbreak\",.5", "", None, "z\n"]
    assert found(schemas.csv_columns(spark.createDataFrame([(x,) for x in files], "body string"))) == {"a": ("double", 4), "b": ("string", 3), "c d": ("string", 0), "e": ("double", 2), "z": ("string", 0)}


def test_delimited_columns(spark):
    lines = [(1, "City;N;x|y\r"), (2, "A;5;\r"), (3, "B;6;1e5"), (4, "C"), (5, "D;;7;more")]
    assert found(schemas.delimited_columns(spark.createDataFrame(lines, "line_no int, raw string"))) == {"City": ("string", 4), "N": ("bigint", 2), "x|y": ("double", 2)}
    assert found(schemas.delimited_columns(spark.createDataFrame([], "line_no int, raw string"))) == {}


def test_plays_with_subtotals(spark):
    plays = [("free", 1, 10), ("free", 1, 10), ("free", 2, 20), (None, 2, 20), ("paid", 3, 20)]
    tables = {
        "songplays": spark.createDataFrame(plays, "level string, user_id bigint, start_time int"),
        "users": spark.createDataFrame([(1, "F"), (2, None), (3, "M")], "user_id bigint, gender string"),
        "time": spark.createDataFrame([(10, 0), (20, 5)], "start_time int, weekday int"),
    }
    assert {tuple(r) for r in query_views(spark, PLAYS_WITH_SUBTOTALS, **tables).collect()} == {
        ("all", None, None, None, 5, 3),
        ("level", "free", None, None, 3, 2), ("level", None, None, None, 1, 1), ("level", "paid", None, None, 1, 1),
        ("gender", "free", "F", None, 2, 1), ("gender", "free", None, None, 1, 1), ("gender", None, None, None, 1, 1), ("gender", "paid", "M", None, 1, 1),
        ("weekday", "free", "F", 0, 2, 1), ("weekday", "free", None, 5, 1, 1), ("weekday", None, None, 5, 1, 1), ("weekday", "paid", "M", 5, 1, 1),
    }


def test_files_read_with_inferred_types(spark, scratch_dir):
    for name, text in {"a/x.json": '{"n": 1, "t": "1"}\n{"n": 2.5}', "b/y.json": '{"n": 3}', "b/z.txt": '{"n": 9}', "c.csv": "n;t\n1;é\n2;"}.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write(text)
    records = read_json_glob(spark, f"{scratch_dir}/*/*.json")
    assert dict(records.dtypes) == {"n": "double", "t": "string"} and sorted(r.n for r in records.collect()) == [1, 2.5, 3]
    assert read_json_glob(spark, f"{scratch_dir}/a/*.json", "t int, n int").columns == ["t", "n"]
    table = read_csv(spark, f"{scratch_dir}/c.csv", sep=";", infer=True)
    assert table.dtypes == [("n", "int"), ("t", "string")] and [tuple(r) for r in table.collect()] == [(1, "é"), (2, None)]
    typed = conform(read_csv(spark, f"{scratch_dir}/c.csv", sep=";"), StructType().add("t", "string").add("n", "long"))
    assert typed.dtypes == [("t", "string"), ("n", "bigint")] and typed.agg({"n": "sum"}).first()[0] == 3

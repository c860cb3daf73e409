"""Loads that are repeated, interrupted or late. All rows here are made up for the tests."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from starline.operators.sinks import TableSpec, clear_missing_periods, create_tables, load_period, replace_period
from starline.plans.music import USERS
from starline.plans.music_pipeline import single_run
from starline.sources.event_csv import EVENT_COLUMNS, event_records
from starline.sources.json_lines import is_object, parse_object


def test_a_rerun_without_rows_empties_its_period_only(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "hour string, n int")
    load_period(rows, f"{scratch_dir}/t", ["hour"])
    replace_period(rows.limit(0), f"{scratch_dir}/t", {"hour": "a"})
    assert [r.n for r in spark.read.parquet(f"{scratch_dir}/t").collect()] == [2]
    years = spark.createDataFrame([(2016.0, 1), (2017.0, 2)], "year double, n int")
    load_period(years, f"{scratch_dir}/y", ["year"])
    clear_missing_periods(years.where("n = 2"), f"{scratch_dir}/y", [{"year": 2016}, {"year": 2017}])
    assert [r.n for r in spark.read.parquet(f"{scratch_dir}/y").collect()] == [2]


def test_a_killed_run_blocks_only_for_a_while_and_a_long_one_all_along(spark, scratch_dir):
    with single_run(spark, scratch_dir):
        files = [file for file in os.listdir(scratch_dir) if file.startswith("_run-")]
    for file in files:  # what a killed run leaves
        open(f"{scratch_dir}/{file}", "w").close()
    assert len(files) == 2
    with pytest.raises(RuntimeError, match="another run"), single_run(spark, scratch_dir):
        pass
    time.sleep(3)
    with single_run(spark, scratch_dir, dead_after=2):
        time.sleep(5)
        with pytest.raises(RuntimeError, match="another run"), single_run(spark, scratch_dir, dead_after=2):
            pass


def test_one_run_at_a_time(spark, scratch_dir):
    with single_run(spark, scratch_dir):
        with pytest.raises(RuntimeError, match="another run"), single_run(spark, scratch_dir):
            pass
        with single_run(spark, f"{scratch_dir}/other"):
            pass
    with single_run(spark, scratch_dir):
        pass


def test_reset_drops_rows(spark, scratch_dir):
    specs = [TableSpec("plain", "id bigint"), TableSpec("parted", "id bigint, day string", partition_by=("day",))]
    for _ in range(2):
        create_tables(spark, "reruns", specs, scratch_dir, reset=True)
        spark.sql("INSERT INTO reruns.plain VALUES (1)")
        spark.sql("INSERT INTO reruns.parted VALUES (1, 'x')")
        assert spark.table("reruns.plain").count() == spark.table("reruns.parted").count() == 1


def test_only_one_json_object_a_line(spark):
    good = ['{"a": 1}', ' {"a": "x"} ', '{"a": "]"}', "{}"]
    bad = ['{"a": 1}{"a": 2}', "{'a': 1}", '{"a": 1} x}', '{"a": 1}] x}', '{"a": 1}, {"a": 2}', '{"a": 1', "[1]", "", "7"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "raw string").withColumn("p", parse_object(F.col("raw"), [("a", "string")]))
    found = {r.raw: r.ok for r in lines.select("raw", is_object(F.col("raw"), F.col("p")).alias("ok")).collect()}
    assert found == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def test_long_csv_fields(spark):
    body = ",".join(EVENT_COLUMNS) + "\n" + "y" * 140_000 + "," * 16 + "\n"
    assert event_records(spark.createDataFrame([("p", body)], "path string, body string")).select(F.length("artist")).first()[0] == 140_000

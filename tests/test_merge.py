"""Keyed loads against row-by-row models, with odd rows: null values,
repeated keys within a batch, replays and several partitionings."""

import random

import pytest

from starline.operators.merge import insert_ignore, upsert_columns, upsert_rows
from starline.operators.scan import fill_forward

SCHEMA = "k int, a string, lvl string, o int"


def model_insert_ignore(target, batch):
    table = {r[0]: r for r in target}
    for r in sorted(batch, key=lambda r: r[3]):
        table.setdefault(r[0], r)
    return sorted(table.values())


def model_upsert_columns(target, batch):
    table = {r[0]: list(r) for r in target}
    for r in sorted(batch, key=lambda r: r[3]):
        if r[0] in table:
            table[r[0]][2] = r[2]
        else:
            table[r[0]] = list(r)
    return sorted(tuple(v) for v in table.values())


def model_upsert_rows(target, batch):
    table = {r[0]: r for r in target}
    for r in sorted(batch, key=lambda r: r[3]):
        table[r[0]] = r
    return sorted(table.values())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def data():
    rnd = random.Random(7)
    target = [(k, f"t{k}", rnd.choice(["free", "paid", None]), -k) for k in range(0, 30, 2)]
    batch = [(rnd.randrange(40), f"b{i}", rnd.choice(["free", "paid", None]), i) for i in range(80)]
    return target, batch


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_insert_ignore(spark, data, parts):
    target, batch = data
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA).repartition(parts)
    assert rows(insert_ignore(t, b, ["k"], ["o"])) == model_insert_ignore(target, batch)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_upsert_columns(spark, data, parts):
    target, batch = data
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA).repartition(parts)
    got = rows(upsert_columns(t, b, ["k"], ["lvl"], ["o"]))
    want = model_upsert_columns(target, batch)
    # the first-row columns keep their stored values; the order column is not a table column here
    assert [(r[0], r[1], r[2]) for r in got] == [(r[0], r[1], r[2]) for r in want]


def test_upsert_columns_replay_and_null_level(spark):
    t = spark.createDataFrame([(1, "x", "paid", 0)], SCHEMA)
    b = spark.createDataFrame([(1, "y", "free", 1), (1, "z", None, 2), (2, "n", "free", 3)], SCHEMA)
    once = upsert_columns(t, b, ["k"], ["lvl"], ["o"], cols=["k", "a", "lvl"])
    twice = upsert_columns(once, b, ["k"], ["lvl"], ["o"], cols=["k", "a", "lvl"])
    assert rows(once) == [(1, "x", None), (2, "n", "free")]
    assert rows(twice) == rows(once)


@pytest.mark.parametrize("parts", [1, 5])
def test_upsert_rows(spark, data, parts):
    target, batch = data
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA).repartition(parts)
    assert rows(upsert_rows(t, b, ["k"], ["o"])) == model_upsert_rows(target, batch)
    assert rows(upsert_rows(None, b, ["k"], ["o"])) == model_upsert_rows([], batch)


@pytest.mark.parametrize("chunk", [1, 4, 1000])
@pytest.mark.parametrize("inclusive", [True, False])
def test_fill_forward(spark, chunk, inclusive):
    from pyspark.sql import functions as F

    rnd = random.Random(3)
    vals = [(i, rnd.choice([None, None, "a", "b", "c"])) for i in range(60)]
    df = spark.createDataFrame(vals, "pos int, v string").repartition(4)
    got = {r.pos: r.out for r in fill_forward(df, "v", ["pos"], F.floor(F.col("pos") / chunk), "out", inclusive).collect()}
    last, want = None, {}
    for pos, v in vals:
        if inclusive and v is not None:
            last = v
        want[pos] = last
        if not inclusive and v is not None:
            last = v
    assert got == want

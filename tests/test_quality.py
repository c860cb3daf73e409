"""Quality checks pass on good input and fail on bad input."""

import pytest

from starline.operators import quality as Q


def test_not_empty(spark):
    full = spark.range(3)
    empty = spark.range(0)
    rows = {r.table_name: r for r in Q.check_not_empty({"full": full, "empty": empty}).collect()}
    assert rows["full"].passed and rows["full"].observed == 3
    assert not rows["empty"].passed
    with pytest.raises(ValueError, match="empty"):
        Q.raise_on_failure(Q.check_not_empty({"full": full, "empty": empty}))


def test_primary_key_and_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d")], "k int, v string")
    pk = Q.check_primary_key([("t", df, ["k"])]).collect()[0]
    assert (pk.duplicate_keys, pk.null_keys, pk.passed) == (1, 1, False)
    ok = Q.check_primary_key([("t", df.where("k = 3"), ["k"])]).collect()[0]
    assert ok.passed
    nn = {r.column_name: r for r in Q.check_not_null([("t", df, ["k", "v"])]).collect()}
    assert nn["k"].null_rows == 1 and nn["v"].null_rows == 1 and not nn["k"].passed


def test_sql_checks(spark):
    spark.range(5).createOrReplaceTempView("five")
    spark.range(0).createOrReplaceTempView("none")
    checks = [
        {"table_name": "five", "test_sql": "SELECT COUNT(*) FROM five", "comparison": ">", "expected": 0},
        {"table_name": "five_lt", "test_sql": "SELECT COUNT(*) FROM five", "comparison": "<", "expected": 3},
        {"table_name": "five_eq", "test_sql": "SELECT COUNT(*) FROM five", "comparison": "=", "expected": 5},
        {"table_name": "empty_result", "test_sql": "SELECT id FROM none", "comparison": "=", "expected": 0},
    ]
    got = {r.table_name: r.passed for r in Q.check_sql(spark, checks).collect()}
    assert got == {"five": True, "five_lt": False, "five_eq": True, "empty_result": False}
    with pytest.raises(ValueError, match="unknown comparison"):
        Q.check_sql(spark, [dict(checks[0], comparison=">=")])


def test_schema_check(spark):
    from pyspark.sql.types import StructType

    df = spark.createDataFrame([(1, "x")], "a int, extra string")
    declared = StructType.fromDDL("a bigint, b string")
    rows = {(r.column_name): r for r in Q.check_schema(spark, {"t": (df, declared)}).collect()}
    assert rows["a"].observed_type == "int" and not rows["a"].passed
    assert rows["b"].observed_type is None and not rows["b"].passed
    assert rows["extra"].expected_type is None and not rows["extra"].passed


def test_replay(spark):
    once = spark.createDataFrame([(1,), (2,)], "x int")
    twice = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    r = Q.check_replay("load", once, twice).collect()[0]
    assert (r.extra_rows, r.missing_rows, r.passed) == (1, 0, False)


def test_replay_shuffles_rows_once(spark):
    once = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "x int, y string")
    twice = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "x int, y string")
    result = Q.check_replay("load", once, twice)
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in result.collect()] == [("load", 2, 1, False)]


def test_an_empty_table_stops_the_load(spark):
    full = spark.range(3)
    Q.raise_if_empty({"full": full})
    with pytest.raises(ValueError, match="empty one"):
        Q.raise_if_empty({"full": full, "empty one": full.where("id > 5")})

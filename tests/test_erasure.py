"""Erasing users from stored tables. All users and log lines here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from starline.operators import erasure
from starline.operators.erasure import ErasableTable, erase
from starline.plans import user_erasure

ROWS = [(1, 2018, "a"), (1, 2019, "b"), (2, 2018, "c"), (2, 2018, "c"), (None, 2018, "d"), (1, None, "e"), (3, 2020, "f"), (None, None, "g"), (4, 2021, "h")]


def contents(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("user_id", "year", "what").collect()), key=str)


def left(*gone):
    return sorted((row for row in ROWS if row[0] not in gone), key=str)


@pytest.mark.parametrize("by", [(), ("year",)])
def test_only_the_named_users_go(spark, scratch_dir, by):
    table = ErasableTable(f"{scratch_dir}/t", F.col("user_id"), by)
    spark.createDataFrame(ROWS, "user_id bigint, year int, what string").write.partitionBy(*by).parquet(table.path)
    ids = spark.createDataFrame([(1,), (4,), (1,), (None,), (9,)], "id bigint")
    assert erase(spark, table, ids) == (4, 5)
    assert contents(spark, table.path) == left(1, 4)
    assert erase(spark, table, ids) == (0, 5)
    assert spark.read.parquet(table.safe_copy).isEmpty()
    assert erase(spark, table, spark.createDataFrame([(2,), (3,)], "id bigint")) == (3, 2)
    assert contents(spark, table.path) == left(1, 2, 3, 4)


@pytest.mark.parametrize("by", [(), ("year",)])
def test_a_run_that_breaks_off_loses_no_other_row(spark, scratch_dir, by, monkeypatch):
    table = ErasableTable(f"{scratch_dir}/t", F.col("user_id"), by)
    spark.createDataFrame(ROWS, "user_id bigint, year int, what string").write.partitionBy(*by).parquet(table.path)
    ids = spark.createDataFrame([(1,)], "id bigint")
    write = erasure.write_overwrite

    # Old files are gone and the new ones don't arrive.
    def lose_a_year(rows, path, by):
        rows.limit(0).drop("year").write.mode("overwrite").parquet(f"{path}/year=2018")
        raise OSError("executor lost")

    def lose_all(rows, path):
        if path != table.path:
            return write(rows, path)
        rows.limit(0).write.mode("overwrite").parquet(path)
        raise OSError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "write_overwrite", lose_all)
        patch.setattr(erasure, "load_period", lose_a_year)
        with pytest.raises(OSError):
            erase(spark, table, ids)
    assert contents(spark, table.path) != left(1)
    erase(spark, table, ids)
    assert contents(spark, table.path) == left(1)


@pytest.mark.parametrize("few", [True, False])
def test_few_keys_are_found_without_a_shuffle_of_the_table(spark, scratch_dir, few, monkeypatch):
    table = ErasableTable(f"{scratch_dir}/t", F.col("user_id"))
    spark.createDataFrame(ROWS, "user_id bigint, year int, what string").write.parquet(table.path)
    write, plans = erasure.write_overwrite, []

    def note(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path)

    monkeypatch.setattr(erasure, "write_overwrite", note)
    if not few:
        monkeypatch.setattr(erasure, "FEW_KEYS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys came from a large table
    try:
        assert erase(spark, table, spark.createDataFrame([(1,), (4,), (1,)], "id bigint")) == (4, 5)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("Exchange hashpartitioning(user_id" in plans[0]) is not few
    assert contents(spark, table.path) == left(1, 4)


def test_cancelled_users_leave_all_tables(spark, scratch_dir):
    line = {"src_file": "x", "page": "NextSong", "userId": "7", "firstName": "Ann", "lastName": "Lee", "gender": "F", "level": "free", "song": "S", "artist": "A", "length": 1.0, "ts": 1541000000000, "sessionId": 5}
    changes = [{}, {}, {"userId": "8"}, {"userId": "007", "page": "Home"}, {"userId": ""}, {"userId": None}, {"userId": "7x"}, {"page": "Cancellation Confirmation"}, {"userId": "", "page": "Cancellation Confirmation"}, {"userId": "8", "song": "T"}]
    schema = "src_file string, line_no int, artist string, firstName string, gender string, lastName string, length double, level string, location string, page string, sessionId bigint, song string, ts bigint, userAgent string, userId string"
    log = spark.createDataFrame([line | change | {"line_no": number} for number, change in enumerate(changes)], schema)
    record = '{"num_songs": 1, "artist_id": "AR1", "artist_latitude": null, "artist_longitude": null, "artist_location": "", "artist_name": "A", "song_id": "SO1", "title": "S", "duration": 1.0, "year": 0}'
    songs = spark.createDataFrame([("s.json", record)], "path string, body string")
    user_erasure.store_listener_tables(spark, songs, log, scratch_dir)
    for removed in ((2, 1, 4), (0, 0, 0)):
        found = user_erasure.erase_users(spark, scratch_dir, user_erasure.cancelled_users(log)).collect()
        assert [tuple(row) for row in found] == [("songplays", removed[0], 1), ("users", removed[1], 1), ("staging_events", removed[2], 6)]

"""The four star variants on a small case that tells them apart.

Three song records share the title T and artist A (200.25 s, 200.375 s and
300 s). Four events of user 7, one session, on Sunday 2018-11-04 UTC. All
names and values are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starline.operators import sequence
from starline.plans import incremental
from starline.plans import music as M
from starline.sources.event_csv import EVENT_COLUMNS, event_csv_extract

SONG_ROWS = [
    ("f1.json", 0, "S1", "T", "AR1", "A", "Town", 1.5, -2.5, 1, 200.25, 2001),
    ("f2.json", 0, "S2", "T", "AR1", "A", "Town", 1.5, -2.5, 1, 200.375, 2002),
    ("f3.json", 0, "S3", "T", "AR1", "A", "Town", 1.5, -2.5, 1, 300.0, 0),
]
SONG_SCHEMA = (
    "path string, line int, song_id string, title string, artist_id string, artist_name string, "
    "artist_location string, artist_latitude double, artist_longitude double, num_songs int, "
    "duration double, year int"
)
LOG_SCHEMA = (
    "src_file string, line_no int, artist string, auth string, firstName string, gender string, "
    "itemInSession int, lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status int, ts bigint, "
    "userAgent string, userId string"
)


def log_row(line, ts, page, song, artist, length, last, level, item):
    return ("log/2018-11-04-00-events.json", line, artist, "Logged In", "Ann", "F", item, last, length, level,
            "Town, ST", "PUT", page, 1.0, 5, song, 200, ts, "agent", "7")


LOG_ROWS = [
    log_row(0, 1541289600100, "NextSong", "T", "A", 200.25, "Old", "free", 0),
    log_row(1, 1541289600999, "NextSong", "T", "A", 250.0, "Old", "free", 1),
    log_row(2, 1541289660000, "NextSong", "X", "A", 100.0, "New", "paid", 2),
    log_row(3, 1541289720000, "Home", None, None, None, "New", "free", 3),
]


@pytest.fixture(scope="module")
def inputs(spark):
    songs = spark.createDataFrame(SONG_ROWS, SONG_SCHEMA)
    # the last line is staged twice; it must count once
    log = spark.createDataFrame(LOG_ROWS + [LOG_ROWS[2]], LOG_SCHEMA)
    return songs, log


def test_keyed(inputs):
    songs, log = inputs
    fact = M.songplays_keyed(log, songs).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in fact] == [1, 2, 3]
    assert [r.song_id for r in fact] == ["S1", None, None]
    assert fact[0].start_time == dt.datetime(2018, 11, 4, 0, 0, 0)
    users = M.users_keyed(log).collect()
    assert [(u.last_name, u.level) for u in users] == [("Old", "paid")]
    time = M.time_keyed(log).collect()
    assert len(time) == 2 and {t.weekday for t in time} == {6}


def test_warehouse(inputs):
    songs, log = inputs
    fact = M.songplays_warehouse(log, songs).orderBy("songplay_id").collect()
    assert len(fact) == 7
    assert [r.songplay_id for r in fact] == list(range(7))
    assert sum(r.song_id is not None for r in fact) == 6
    users = M.users_latest(log).collect()
    assert [(u.last_name, u.level) for u in users] == [("New", "free")]
    time = M.time_from_fact(M.songplays_warehouse(log, songs)).collect()
    assert len(time) == 2 and {t.weekday for t in time} == {0}


def test_lake(inputs):
    songs, log = inputs
    fact = M.songplays_lake(log, songs).collect()
    assert len(fact) == 6 and all(r.song_id for r in fact)
    assert len({r.songplay_id for r in fact}) == 6
    users = {(u.last_name, u.level) for u in M.users_distinct(log).collect()}
    assert users == {("Old", "free"), ("New", "paid")}
    assert {t.weekday for t in M.time_lake(log).collect()} == {1}


def test_scheduled(inputs):
    songs, log = inputs
    fact = M.songplays_scheduled(log, songs).collect()
    assert len(fact) == 4
    assert sum(r.song_id is not None for r in fact) == 2
    # the id is the MD5 of session id and start time, so the two plays in second 0 share it
    ids = [r.songplay_id for r in fact]
    assert len(set(ids)) == 2 and all(len(i) == 32 for i in ids)


def test_keyed_drops_copies_of_lines_without_a_shuffle_for_it(spark, inputs, monkeypatch):
    songs, log = inputs
    no_texts = spark.createDataFrame([log_row(4, 1541289540000, "NextSong", None, None, None, None, None, None)], LOG_SCHEMA)
    plans, freeze = [], sequence.freeze

    def note(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return freeze(rows)

    monkeypatch.setattr(sequence, "freeze", note)
    fact = M.songplays_keyed(log.union(no_texts).union(log).union(no_texts).repartition(5), songs).collect()
    assert sorted((r.songplay_id, r.song_id, r.level) for r in fact) == [(1, None, None), (2, "S1", "free"), (3, None, "free"), (4, None, "paid")]
    assert "hashpartitioning(src_file" not in plans[0] and plans[0].count("rangepartitioning") == 1
    assert M.songplays_keyed(log.limit(0), songs).isEmpty()


def test_sequence_ids_follow_total_order(spark):
    from starline.operators.sequence import with_sequence_id

    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    got = {(r.a, r.b, r.c): r.seq for r in with_sequence_id(df, "seq", ["a", "b", "c"], start=10).collect()}
    want = {row: i + 10 for i, row in enumerate(sorted(rows))}
    assert got == want


def test_sequence_ids_count_copies_once(spark):
    rows = [(i % 7 or None, i, f"text {i}") for i in range(200)]
    df = spark.createDataFrame(rows + rows[50:] + rows[150:], "a int, b int, c string").repartition(5)
    numbered = sequence.with_sequence_id(df, "seq", ["a", "b"], drop_copies=True).collect()
    in_order = sorted(rows, key=lambda row: (row[0] or 0, row[1]))
    assert sorted((r.seq, r.a, r.b, r.c) for r in numbered) == [(i, *row) for i, row in enumerate(in_order, 1)]


def test_plays_by_hour(spark):
    from starline.plans.listening_reports import plays_by_hour

    rows = [("2018-11-01 10:00:00", "s", 1), ("2018-11-01 10:59:59", None, 1), ("2018-11-01 11:00:00", "s", 2)]
    plays = spark.createDataFrame(rows, "t string, song_id string, user_id long").selectExpr("cast(t as timestamp_ntz) start_time", "song_id", "user_id")
    assert {(r.hour_start.hour, r.plays, r.matched, r.users) for r in plays_by_hour(plays).collect()} == {(10, 2, 1, 1), (11, 1, 1, 1)}


def test_replay_compares_appended_plays_but_no_stored_ones(spark, inputs, scratch_dir):
    songs, log = inputs
    M.songplays_keyed(log, songs).write.parquet(f"{scratch_dir}/songplays")
    no_texts = spark.createDataFrame([log_row(4, 1541289780000, "NextSong", None, None, None, None, None, 4)], LOG_SCHEMA)
    delivered = log.union(no_texts).withColumnRenamed("src_file", "path")
    redelivered = delivered.withColumn("path", F.lit("log/again.json"))
    event_files = spark.createDataFrame([("e.csv", ",".join(EVENT_COLUMNS) + "\n")], "path string, body string")
    for batch, appended in ((delivered.union(redelivered), 4), (delivered.limit(0), 0)):
        report = incremental.replay_report(
            M.users_keyed(log), spark.read.parquet(f"{scratch_dir}/songplays"), incremental.distinct_events(batch), songs, event_csv_extract(event_files, keep_position=True)
        )
        assert scratch_dir not in report._jdf.queryExecution().executedPlan().toString()
        assert {tuple(row) for row in report.collect()} == {
            ("users_level_upsert", 0, 0, True), ("plays_by_session", 0, 0, True), ("songplays_append_ids", appended, 0, not appended)
        }

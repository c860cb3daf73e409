"""Listening reports, code report and period loads over small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starline.plans import listening_reports as R
from starline.plans import music_pipeline as MP
from starline.plans import travel as T
from starline.plans import travel_pipeline as TP

EVENT = "src_file string, line_no int, page string, userId string, song string, artist string, length double, level string, ts bigint, sessionId bigint, itemInSession int, location string, userAgent string, firstName string, lastName string, gender string"
CATALOG = "song_id string, title string, artist_id string, name string, duration double"
HOUR = 3_600_000


def events(spark, rows):
    """Rows of (file, line, user, song, artist, length, level, ts)."""
    full = [(f, n, "NextSong", user, song, artist, length, level, ts, 1, n, "X", "U", "F", "L", "F") for f, n, user, song, artist, length, level, ts in rows]
    return spark.createDataFrame(full, EVENT)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_level_history(spark):
    day = 1_541_000_000_000 // (24 * HOUR) * 24 * HOUR
    log = events(spark, [
        ("a", 0, "7", None, None, None, "free", day),
        ("a", 0, "7", None, None, None, "free", day),  # staged twice
        ("a", 1, "7", None, None, None, "free", day + 5 * HOUR),
        ("a", 2, "7", None, None, None, None, day + 5 * HOUR + 1),
        ("a", 3, "7", None, None, None, None, day + 6 * HOUR),
        ("a", 4, "7", None, None, None, "free", day + 6 * HOUR + 2),
        ("a", 5, "8", None, None, None, None, day),
        ("a", 6, "", None, None, None, "paid", day),
    ])
    start = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=day)
    second, third = start + dt.timedelta(hours=5, milliseconds=1), start + dt.timedelta(hours=6, milliseconds=2)
    assert rows(R.user_level_history(log)) == [
        (7, 1, "free", start, second, 2),
        (7, 2, None, second, third, 2),
        (7, 3, "free", third, None, 1),
        (8, 1, None, start, None, 1),
    ]


def test_unmatched_songs(spark):
    catalog = spark.createDataFrame([("s1", "Sun", "a1", "Ann", 10.0), ("s2", "Sun", "a1", "Ann", 20.0)], CATALOG)
    played = [("Sun", "Ann", 10.0), ("Sun", "Ann", 11.0), ("Sun", "Ann", None), (" sun", "ANN ", 10.0), ("Moon", "Ann", 1.0), (None, "Ann", 1.0), (None, "Ann", 2.0)]
    log = events(spark, [("a", i, "7", song, artist, length, "free", i) for i, (song, artist, length) in enumerate(played)])
    assert rows(R.unmatched_songs(log, catalog)) == sorted([
        ("Sun", "Ann", 2, "length"), (" sun", "ANN ", 1, "spelling"), ("Moon", "Ann", 1, "not_in_catalog"), (None, "Ann", 2, "not_in_catalog"),
    ], key=str)


def test_weekly_charts(spark):
    catalog = spark.createDataFrame([(s, "Same title", "a", "Ann", 1.0) for s in ("s1", "s2", "s3")], CATALOG)
    sunday, monday = dt.datetime(2018, 11, 4, 23, 59, 59), dt.datetime(2018, 11, 5)
    plays = [(sunday, 1, "s3"), (monday, 1, "s2"), (monday, 1, "s2"), (monday, 1, "s1"), (monday, 2, "s1"), (monday, 1, "s3"), (monday, 1, None)]
    found = R.song_charts_weekly(spark.createDataFrame(plays, "start_time timestamp_ntz, user_id bigint, song_id string"), catalog)
    assert rows(found.select("week_start", "rank", "song_id", "plays", "listeners")) == [
        (dt.date(2018, 10, 29), 1, "s3", 1, 1),
        (dt.date(2018, 11, 5), 1, "s1", 2, 2),
        (dt.date(2018, 11, 5), 2, "s2", 2, 1),
        (dt.date(2018, 11, 5), 3, "s3", 1, 1),
    ]


def arrivals(spark, records):
    """Records with some of the arrivals columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in T.ARRIVALS.columns) for r in records], T.ARRIVALS.struct)


def test_unknown_codes(spark):
    labels = spark.createDataFrame([("i94cntyl", "0582", "M"), ("$i94prtl", "NYC", "N"), ("i94addrl", "NY", "N"), ("i94model", "1", "Air")], "format string, code string, label string")
    records = [
        {"i94cit": 582.0, "i94res": 999.0, "i94port": "NYC  ", "i94addr": "ny", "i94mode": 1.0},
        {"i94cit": float("nan"), "i94res": 999.0, "i94port": "X ", "i94addr": "NY", "i94mode": 1.5},
        {"i94res": 1.0, "i94port": "X", "i94mode": -0.0},
    ]
    assert rows(T.unknown_codes(arrivals(spark, records), labels)) == [
        ("i94addr", "ny", 1), ("i94mode", "0", 1), ("i94mode", "1.5", 1), ("i94port", "X", 2), ("i94res", "1", 1), ("i94res", "999", 2),
    ]


@pytest.mark.parametrize(("spec", "id_column"), [(TP.MONTHLY_PERSONAL, "personal_id"), (TP.MONTHLY_AIRLINE, "airline_id")])
def test_a_month_is_replaced_also_by_nothing(spark, scratch_dir, spec, id_column):
    records = arrivals(spark, [{"cicid": 1.0, "i94yr": 2016.0, "i94mon": m} for m in (3.0, 4.0, 4.0)] + [{"cicid": 1.0, "i94yr": 2015.0, "i94mon": 4.0}])
    TP.load_all_months(spark, records, scratch_dir, spec)
    for _ in range(2):
        stored = TP.load_month(spark, records, scratch_dir, spec, 2016.0, 4.0)
        assert rows(stored.select("cic_id", "year", "month")) == [(1.0, 2015.0, 4.0), (1.0, 2016.0, 3.0), (1.0, 2016.0, 4.0)]
        assert stored.select(id_column).distinct().count() == 3
    stored = TP.load_month(spark, records.limit(0), scratch_dir, spec, 2016.0, 4.0)
    assert rows(stored.select("year", "month")) == [(2015.0, 4.0), (2016.0, 3.0)]


def test_demographics_years_stay_apart(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "header"), (2, "A;B;1.5;1;2;3;4;5;2.5;AB;R;9"), (3, "A;B;1.5;1;2;3;4;5;2.5;AB;R;9")], "line_no int, raw string")
    for year in (2015, 2016, 2016):
        stored = TP.load_demographics_year(spark, lines, scratch_dir, year)
    assert rows(stored.select("city", "year")) == [("A", 2015), ("A", 2016)]
    assert stored.select("demographic_id").distinct().count() == 2


def test_appended_and_reloaded_tables(spark, scratch_dir):
    songs = spark.createDataFrame([("p", 0, "s1", "Sun", "a1", "Ann", None, None, None, 1, 10.0, 2000)], MP.STAGED_SONGS.struct)
    log = events(spark, [("2018-11-01-00-events.json", i, "7", "Sun", "Ann", 10.2, "free", 1000 * i) for i in range(3)])
    found = MP.run_table_loads(spark, songs, log, scratch_dir, "table_loads")
    assert rows(found) == [("artists", "reload", 1, 1), ("songplays", "append", 3, 6), ("songs", "reload", 1, 1), ("time", "reload", 3, 3), ("users", "reload", 1, 1)]
    stored = spark.table("table_loads.songplays")
    assert stored.where((F.col("user_id") == 7) & (F.col("song_id") == "s1") & (F.length("songplay_id") == 32)).count() == 6

"""The music star schema and its four load variants.

Inputs are song files (one row per file) and staged listening events (one row
per logged line, keyed by ``src_file`` and ``line_no``; a line staged twice is
one line). The star has five tables - songplays, users, songs, artists and
time - and four variants that differ in how plays are matched to songs, how
ids are made and where dimension rows come from:

========== ===================== ============== ===================== ==========
variant    song match            play id        users                 Sunday is
========== ===================== ============== ===================== ==========
keyed      exact title, artist,  gapless from 1 first name, last      6
           duration; one row                    level (upsert)
warehouse  left, title + artist  gapless from 0 latest row, any page   0
lake       inner, title + artist unique, gaps   distinct tuples       1
scheduled  left, + whole seconds MD5 hash       distinct tuples       0
========== ===================== ============== ===================== ==========

A play is a ``NextSong`` event whose ``userId`` is a decimal integer.
Events are ordered by ``ts, sessionId, itemInSession`` and the line's own
position (file, line) as the final tie-break, so every "first" and "last" is
well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.functions.keys import hash_key, with_unique_id
from starline.functions.text import is_decimal_integer
from starline.functions.time import (
    MONDAY_0,
    SUNDAY_0,
    SUNDAY_1,
    calendar_columns,
    format_timestamp,
    from_epoch_ms_seconds,
)
from starline.operators.joins import match_first, match_inner, match_rounded_duration, match_title_artist, song_catalog
from starline.operators.merge import first_per_key, last_per_key
from starline.operators.sequence import with_sequence_id
from starline.operators.sinks import TableSpec
from starline.sources.songs import SONG_COLUMNS

# Order of events within the log: time, session, position, then the line itself.
EVENT_ORDER = ["ts", "sessionId", "itemInSession", "src_file", "line_no"]
SONG_RECORD_ORDER = ["path", "line"]

FACT_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]

SONGPLAYS = TableSpec(
    "songplays",
    "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string",
    key=("songplay_id",),
    required=("start_time", "user_id"),
)
USERS = TableSpec(
    "users",
    "user_id bigint, first_name string, last_name string, gender string, level string",
    key=("user_id",),
)
SONGS = TableSpec(
    "songs",
    "song_id string, title string, artist_id string, year int, duration double",
    key=("song_id",),
    required=("title", "duration"),
)
ARTISTS = TableSpec(
    "artists",
    "artist_id string, name string, location string, latitude double, longitude double",
    key=("artist_id",),
    required=("name",),
)
TIME = TableSpec(
    "time",
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    key=("start_time",),
)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

VARIANT_WEEKDAY = {"keyed": MONDAY_0, "warehouse": SUNDAY_0, "lake": SUNDAY_1, "scheduled": SUNDAY_0}


# ---------------------------------------------------------------- events


def is_play() -> Column:
    return (F.col("page") == "NextSong") & is_decimal_integer("userId")


def distinct_lines(events: DataFrame, keys=("src_file", "line_no")) -> DataFrame:
    """A line staged twice is the same line: keep one copy per key."""
    return events.dropDuplicates(list(keys))


def plays(events: DataFrame, keys=("src_file", "line_no")) -> DataFrame:
    """NextSong events of known users, one row per logged line.

    The filter runs before the de-duplication so only plays are shuffled.
    Without ``keys`` copies stay, for a caller that drops them later.
    """
    found = events.where(is_play())
    return distinct_lines(found, keys) if keys else found


def with_start_time(events: DataFrame) -> DataFrame:
    return events.withColumn("start_time", from_epoch_ms_seconds("ts"))


def fact_rows(matched: DataFrame) -> DataFrame:
    """Fact columns from matched plays, with an id if they have one already."""
    return matched.select(
        from_epoch_ms_seconds("ts").alias("start_time"),
        F.col("userId").cast("bigint").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("bigint").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *[F.col(c) for c in matched.columns if c.startswith("_o_") or c == "songplay_id"],
    )


# ---------------------------------------------------------------- dimensions


def songs_first_per_id(staged_songs: DataFrame) -> DataFrame:
    """One row per song_id from its first record (insert-ignore)."""
    return first_per_key(
        staged_songs, ["song_id"], SONG_RECORD_ORDER, ["title", "artist_id", "year", "duration"]
    ).select(*SONGS.columns)


def songs_distinct(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(*SONGS.columns).distinct()


def songs_all(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(*SONGS.columns)


def _artist_cols(df: DataFrame) -> DataFrame:
    return df.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def artists_first_per_id(staged_songs: DataFrame) -> DataFrame:
    first = first_per_key(
        staged_songs.where(F.col("artist_id").isNotNull()),
        ["artist_id"],
        SONG_RECORD_ORDER,
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return _artist_cols(first)


def artists_distinct(staged_songs: DataFrame) -> DataFrame:
    return _artist_cols(staged_songs).distinct()


def artists_all(staged_songs: DataFrame) -> DataFrame:
    return _artist_cols(staged_songs)


def users_keyed(events: DataFrame, order=EVENT_ORDER) -> DataFrame:
    """Earliest name and gender, latest level (even a null level) per user."""
    p = events.where(is_play()).withColumn("user_id", F.col("userId").cast("bigint"))
    o = F.struct(*[F.col(c) for c in order])
    return (
        p.groupBy("user_id")
        .agg(
            F.min_by(F.struct("firstName", "lastName", "gender"), o).alias("_f"),
            F.max_by(F.struct("level"), o).alias("_l"),
        )
        .select(
            "user_id",
            F.col("_f.firstName").alias("first_name"),
            F.col("_f.lastName").alias("last_name"),
            F.col("_f.gender").alias("gender"),
            F.col("_l.level").alias("level"),
        )
    )


def users_latest(events: DataFrame, order=EVENT_ORDER) -> DataFrame:
    """The latest row of each user on any page."""
    e = events.where(is_decimal_integer("userId")).withColumn("user_id", F.col("userId").cast("bigint"))
    last = last_per_key(e, ["user_id"], order, ["firstName", "lastName", "gender", "level"])
    return last.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_distinct(events: DataFrame) -> DataFrame:
    return (
        events.where(is_play())
        .select(
            F.col("userId").cast("bigint").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def time_table(start_times: DataFrame, convention: str) -> DataFrame:
    """Calendar attributes of each distinct ``start_time``."""
    d = start_times.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    return d.select("start_time", *calendar_columns(F.col("start_time"), convention))


def play_seconds(events: DataFrame) -> DataFrame:
    """start_time of every NextSong event, any user, before any song match."""
    return events.where(F.col("page") == "NextSong").select(from_epoch_ms_seconds("ts").alias("start_time"))


def time_keyed(events: DataFrame) -> DataFrame:
    return time_table(play_seconds(events), MONDAY_0)


def time_lake(events: DataFrame) -> DataFrame:
    return time_table(play_seconds(events), SUNDAY_1)


def time_from_fact(songplays: DataFrame) -> DataFrame:
    return time_table(songplays, SUNDAY_0)


def warehouse_fact_seconds(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """start_time of every warehouse fact row, without numbering the rows."""
    return fact_rows(match_title_artist(plays(events), staged_songs, "left")).select("start_time")


# ---------------------------------------------------------------- facts


def catalog(staged_songs: DataFrame) -> DataFrame:
    return song_catalog(songs_first_per_id(staged_songs), artists_first_per_id(staged_songs))


def songplays_keyed(events: DataFrame, staged_songs: DataFrame, start: int = 1, order=EVENT_ORDER) -> DataFrame:
    """One row per play, matched on exact title, artist and duration (lowest
    song_id among equals), numbered ``start``, ``start+1``, ... in event order."""
    # Copies of a line have the same place in the order, so the numbering finds them side by side.
    matched = match_first(plays(events, keys=()), catalog(staged_songs))
    needed = matched.select(*order, "userId", "level", "song_id", "artist_id", "location", "userAgent")
    numbered = with_sequence_id(needed, "songplay_id", order, start=start, drop_copies=True)
    return fact_rows(numbered).select(*FACT_COLUMNS)


def songplays_warehouse(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Left join on title and artist: a play matching n records gives n rows.
    Ids from 0 in event order, then song_id (nulls first), then the record."""
    matched = match_title_artist(plays(events), staged_songs, "left", extra=["path", "line"])
    keys = [*EVENT_ORDER]
    ordered = matched.select(
        *[F.col(c).alias(f"_o_{c}") for c in keys],
        F.col("song_id").alias("_o_song_id"),
        F.col("song_path").alias("_o_song_path"),
        F.col("song_line").alias("_o_song_line"),
        *matched.columns,
    )
    rows = fact_rows(ordered)
    order = [f"_o_{c}" for c in keys] + ["_o_song_id", "_o_song_path", "_o_song_line"]
    return with_sequence_id(rows, "songplay_id", order, start=0).select(*FACT_COLUMNS)


def songplays_lake(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Inner join on title and artist; unique ids with gaps; year and month."""
    matched = match_inner(plays(events), staged_songs)
    rows = with_unique_id(fact_rows(matched), "songplay_id")
    return rows.select(
        *FACT_COLUMNS,
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
    )


def songplays_scheduled(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Left join on title, artist and duration in whole seconds, against the
    distinct song records; the id is MD5 of session id and start time."""
    distinct_songs = staged_songs.select(*SONG_COLUMNS).distinct()
    matched = match_rounded_duration(plays(events), distinct_songs)
    rows = fact_rows(matched)
    ids = hash_key(F.col("session_id"), format_timestamp(F.col("start_time")))
    return rows.withColumn("songplay_id", ids).select(*FACT_COLUMNS)


def keyed_fact_rows(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The rows of ``songplays_keyed`` without ids: for reports, which need no numbering."""
    return fact_rows(match_first(plays(events), catalog(staged_songs)))


def fact_counts(events: DataFrame, staged_songs: DataFrame, variant: str) -> DataFrame:
    """Fact rows and matched rows of a variant, without numbering them."""
    p = plays(events)
    if variant == "keyed":
        m = match_first(p, catalog(staged_songs))
    elif variant == "warehouse":
        m = match_title_artist(p, staged_songs, "left")
    elif variant == "lake":
        m = match_inner(p, staged_songs)
    elif variant == "scheduled":
        m = match_rounded_duration(p, staged_songs.select(*SONG_COLUMNS).distinct())
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return m.agg(F.count(F.lit(1)).alias("songplays"), F.count("song_id").alias("matched"))

"""Query-shaped listening tables built from the daily event CSV files.

Three tables, each unique on its key and laid out for one lookup:

* ``plays_by_session``      - song at (session_id, item_in_session);
* ``plays_by_user_session`` - a user's session plays in position order;
* ``users_by_song``         - the users who played a title.

They are loaded like a key-value store: records are written in the order
of their ``ts`` (as a number), then file path, then position in the file,
and the last write to a key replaces the row. That is an aggregation per
key on the write order, so a hot key never becomes one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.merge import upsert_rows
from starline.operators.sinks import TableSpec, create_tables, look_up, write_query_table
from starline.session import freeze

PLAYS_BY_SESSION = TableSpec(
    "plays_by_session",
    "session_id bigint, item_in_session int, artist_name string, song_title string, length float",
    key=("session_id", "item_in_session"),
    bucket_by=("session_id",),
    sort_by=("session_id", "item_in_session"),
)
PLAYS_BY_USER_SESSION = TableSpec(
    "plays_by_user_session",
    "user_id bigint, session_id bigint, item_in_session int, artist_name string, song_title string, "
    "first_name string, last_name string",
    key=("user_id", "session_id", "item_in_session"),
    bucket_by=("user_id", "session_id"),
    sort_by=("user_id", "session_id", "item_in_session"),
)
USERS_BY_SONG = TableSpec(
    "users_by_song",
    "song_title string, user_id bigint, first_name string, last_name string",
    key=("song_title", "user_id"),
    bucket_by=("song_title",),
    sort_by=("song_title", "user_id"),
)
LOOKUPS = (PLAYS_BY_SESSION, PLAYS_BY_USER_SESSION, USERS_BY_SONG)

WRITE_ORDER = ["_ts", "path", "record_no"]


def _with_write_order(records: DataFrame) -> DataFrame:
    return records.withColumn("_ts", F.col("ts").try_cast("bigint"))


def plays_by_session_rows(records: DataFrame) -> DataFrame:
    """Candidate rows in write order columns (not yet unique)."""
    r = _with_write_order(records)
    return r.select(
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("length").try_cast("float").alias("length"),
        *WRITE_ORDER,
    ).where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())


def plays_by_user_session_rows(records: DataFrame) -> DataFrame:
    r = _with_write_order(records)
    return r.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        *WRITE_ORDER,
    ).where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())


def users_by_song_rows(records: DataFrame) -> DataFrame:
    r = _with_write_order(records)
    return r.select(
        F.col("song").alias("song_title"),
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        *WRITE_ORDER,
    ).where(F.col("user_id").isNotNull() & F.col("song_title").isNotNull())


ROWS = {
    "plays_by_session": (PLAYS_BY_SESSION, plays_by_session_rows),
    "plays_by_user_session": (PLAYS_BY_USER_SESSION, plays_by_user_session_rows),
    "users_by_song": (USERS_BY_SONG, users_by_song_rows),
}


def load(target: DataFrame | None, records: DataFrame, table: str) -> DataFrame:
    """The table after writing ``records`` into ``target`` (or an empty table)."""
    spec, rows = ROWS[table]
    return upsert_rows(target, rows(records), list(spec.key), WRITE_ORDER, cols=spec.columns)


def build(records: DataFrame, table: str) -> DataFrame:
    return load(None, records, table)


def song_at_position(plays_by_session: DataFrame, session_id: int, item: int) -> DataFrame:
    session = look_up(plays_by_session, PLAYS_BY_SESSION, session_id=session_id)
    return session.where(F.col("item_in_session") == item).select("artist_name", "song_title", "length")


def session_playlist(plays_by_user_session: DataFrame, user_id: int, session_id: int) -> DataFrame:
    return (
        look_up(plays_by_user_session, PLAYS_BY_USER_SESSION, user_id=user_id, session_id=session_id)
        .select("item_in_session", "artist_name", "song_title", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def listeners_of_song(users_by_song: DataFrame, title: str) -> DataFrame:
    return (
        look_up(users_by_song, USERS_BY_SONG, song_title=title)
        .select("user_id", "first_name", "last_name")
        .orderBy("user_id")
    )


def load_tables(spark: SparkSession, records: DataFrame, database: str, root: str, reset: bool = False, names: Sequence[str] = tuple(ROWS)) -> DataFrame:
    """Create the named tables if absent, write ``records`` into each (a later
    write to a key replaces the earlier row), and return (table_name, rows).

    The merged result is frozen before it replaces the stored table, since it
    was computed from that table.
    """
    specs = [ROWS[name][0] for name in names]
    create_tables(spark, database, specs, root, reset=reset)
    if len(specs) > 1:
        records = freeze(records)  # files are split into records once
    counts = []
    for spec in specs:
        name = f"{database}.{spec.name}"
        stored = spark.table(name).select(*spec.columns)
        merged = freeze(load(stored, records, spec.name))
        write_query_table(merged, database, spec, f"{root}/{spec.name}")
        spark.catalog.refreshTable(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

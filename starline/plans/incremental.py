"""Incremental loads of newly delivered log lines into the keyed star.

A delivery may contain the same event twice (a file redelivered under
another name), so a batch is first reduced to distinct events - equal in all
18 log fields - keeping the copy with the smallest (path, line_no).

* ``append_songplays`` appends the batch's plays with gapless ids that
  continue after the stored maximum; nothing stored is rewritten.
* ``upsert_users`` merges the batch into the user dimension: new users get
  their first batch play's name and gender, every user with a batch play
  takes the level of their last batch play (even a null one).
* ``replay_report`` shows which loads are safe to run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.operators.merge import first_per_key, upsert_columns
from starline.operators.quality import check_replay
from starline.plans import lookups as LK
from starline.plans import music as M
from starline.session import freeze
from starline.sources.logs import LOG_COLUMNS

BATCH_ORDER = ["ts", "sessionId", "itemInSession", "path", "line_no"]


def distinct_events(staged: DataFrame) -> DataFrame:
    """One row per distinct event (all 18 log fields), keeping the copy with
    the smallest path, then line_no."""
    return first_per_key(staged, LOG_COLUMNS, ["path", "line_no"], ["path", "line_no"]).select(
        "path", "line_no", *LOG_COLUMNS
    )


def batch_songplays(batch_events: DataFrame, staged_songs: DataFrame, stored_max: int | None) -> DataFrame:
    start = 1 if stored_max is None else int(stored_max) + 1
    return M.songplays_keyed(batch_events, staged_songs, start=start, order=BATCH_ORDER)


def stored_max_id(songplays: DataFrame):
    return songplays.agg(F.max("songplay_id")).first()[0]


def append_songplays(songplays_path: str, batch_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Append the batch's plays to the stored fact; return the appended rows."""
    spark = batch_events.sparkSession
    stored = spark.read.schema(M.SONGPLAYS.struct).parquet(songplays_path)
    new = batch_songplays(batch_events, staged_songs, stored_max_id(stored))
    new.select(*M.SONGPLAYS.columns).write.mode("append").parquet(songplays_path)
    return new


def batch_users(batch_events: DataFrame) -> DataFrame:
    plays = batch_events.where(M.is_play())
    return plays.select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *[F.col(c).alias(f"_o_{c}") for c in BATCH_ORDER],
    )


def upsert_users(users: DataFrame, batch_events: DataFrame) -> DataFrame:
    return upsert_columns(
        users,
        batch_users(batch_events),
        ["user_id"],
        ["level"],
        [f"_o_{c}" for c in BATCH_ORDER],
        cols=M.USERS.columns,
    )


def replay_report(
    users: DataFrame,
    songplays: DataFrame,
    batch_events: DataFrame,
    staged_songs: DataFrame,
    event_records: DataFrame,
) -> DataFrame:
    """Each load run twice versus once, compared as multisets of rows.

    An append leaves the stored plays as they are. They are in both tables and cancel out,
    so only the appended plays are compared.
    """
    batch_events = freeze(batch_events)  # each load below needs them
    once_users = upsert_users(users, batch_events)
    twice_users = upsert_users(once_users, batch_events)

    once_pbs = LK.load(None, event_records, "plays_by_session")
    twice_pbs = LK.load(once_pbs, event_records, "plays_by_session")

    cols = M.SONGPLAYS.columns
    first = batch_songplays(batch_events, staged_songs, stored_max_id(songplays)).select(*cols)
    once_fact = songplays.select(*cols).unionByName(first)
    second = batch_songplays(batch_events, staged_songs, stored_max_id(once_fact)).select(*cols)

    return (
        check_replay("users_level_upsert", once_users, twice_users)
        .unionByName(check_replay("plays_by_session", once_pbs, twice_pbs))
        .unionByName(check_replay("songplays_append_ids", first, first.unionByName(second)))
    )

"""Erase listeners who ask for it, or who cancelled, from the stored lake and the staged log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.functions.text import is_decimal_integer
from starline.operators.erasure import ErasableTable, erase, put_back
from starline.operators.sinks import write_overwrite, write_partitioned
from starline.plans import music as M
from starline.plans.music_pipeline import LAKE_SONGPLAYS, stage_songs
from starline.session import freeze

#: The staged log is stored in so many groups of users, so that an erasure rewrites few of them.
USER_GROUPS = 64


def logged_user() -> Column:
    """The user of a log line; null if its userId isn't a decimal integer of 64 bits."""
    return F.when(is_decimal_integer("userId"), F.col("userId").try_cast("bigint"))


def listener_tables(dest: str) -> dict[str, ErasableTable]:
    """The tables below ``dest`` that tell of single users."""
    return {
        "songplays": ErasableTable(f"{dest}/songplays", F.col("user_id"), LAKE_SONGPLAYS.partition_by),
        "users": ErasableTable(f"{dest}/users", F.col("user_id")),
        "staging_events": ErasableTable(f"{dest}/staging_events", logged_user(), ("user_group",)),
    }


def store_listener_tables(spark: SparkSession, song_files: DataFrame, log: DataFrame, dest: str) -> None:
    """Write the lake's plays and users, and all log lines by groups of users."""
    tables = listener_tables(dest)
    for table in tables.values():
        put_back(spark, table)
    staged = stage_songs(song_files, f"{dest}/staging_songs")
    write_partitioned(M.songplays_lake(log, staged), tables["songplays"].path, LAKE_SONGPLAYS.partition_by, sort_by=("user_id",))
    write_overwrite(M.users_distinct(log), tables["users"].path)
    group = F.coalesce(F.pmod(F.xxhash64(logged_user()), F.lit(USER_GROUPS)).cast("int"), F.lit(-1))
    write_partitioned(log.withColumn("user_group", group), tables["staging_events"].path, ("user_group",), sort_by=("userId",))


def cancelled_users(log: DataFrame) -> DataFrame:
    """(user_id): everyone who confirmed a cancellation."""
    return log.where(F.col("page") == "Cancellation Confirmation").select(logged_user().alias("user_id")).where("user_id is not null").distinct()


def erase_users(spark: SparkSession, dest: str, users: DataFrame) -> DataFrame:
    """(table_name, removed, kept): erase the users from all tables below ``dest``.

    The staged log comes last: until all else is done it still tells who cancelled.
    """
    users = freeze(users)  # each table needs them
    counts = [(name, *erase(spark, table, users)) for name, table in listener_tables(dest).items()]
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")

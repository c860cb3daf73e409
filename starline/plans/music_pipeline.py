"""End-to-end music star loads, one per variant.

Each run stages its inputs to Parquet once (a shared scan and a lineage cut),
builds the five tables, writes them under ``dest`` and gates on quality
checks. Tables are read back from storage for the checks and the returned
fact, so nothing is computed twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from dataclasses import replace
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.functions.time import SUNDAY_0, weekday_number
from starline.operators import quality as Q
from starline.operators.sinks import (
    TableSpec,
    create_tables,
    load_dimension,
    load_fact,
    read_small_partitions,
    read_table,
    replace_period,
    write_distributed,
    write_overwrite,
    write_partitioned,
)
from starline.plans import music as M
from starline.session import freeze
from starline.sources.songs import SONG_COLUMNS, stage_song_files

STAGED_SONGS = TableSpec(
    "staging_songs",
    "path string, line int, song_id string, title string, artist_id string, artist_name string, "
    "artist_location string, artist_latitude double, artist_longitude double, num_songs int, "
    "duration double, year int",
)

LAKE_SONGPLAYS = TableSpec(
    "songplays",
    M.SONGPLAYS.schema + ", year int, month int",
    partition_by=("year", "month"),
)
LAKE_SONGS = TableSpec("songs", M.SONGS.schema, key=("song_id",), partition_by=("year", "artist_id"))
LAKE_TIME = TableSpec("time", M.TIME.schema, key=("start_time",), partition_by=("year", "month"))
SCHEDULED_SONGPLAYS = M.SONGPLAYS.schema.replace("songplay_id bigint", "songplay_id string")  # hashed ids
HOURLY_SONGPLAYS = TableSpec(
    "songplays",
    SCHEDULED_SONGPLAYS + ", hour string",
    partition_by=("hour",),
)


def stage_songs(song_files: DataFrame, path: str) -> DataFrame:
    """Stage song files to Parquet (replacing earlier staging) and read back."""
    write_overwrite(stage_song_files(song_files), path)
    return read_table(song_files.sparkSession, path, STAGED_SONGS)


def _write(df: DataFrame, spec: TableSpec, path: str) -> None:
    write_overwrite(df.select(*spec.columns), path)


def gate(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> None:
    """Fail the run if a table is empty, a key repeats or a required column is null."""
    Q.raise_on_failure(Q.check_not_empty(tables), "not_empty")
    keyed = [(n, tables[n], list(specs[n].key)) for n in tables if specs[n].key]
    if keyed:
        Q.raise_on_failure(Q.check_primary_key(keyed), "primary_key")
    required = [(n, tables[n], list(specs[n].required)) for n in tables if specs[n].required]
    if required:
        Q.raise_on_failure(Q.check_not_null(required), "not_null")


# ---------------------------------------------------------------- keyed


def run_keyed(spark: SparkSession, song_files: DataFrame, events: DataFrame, dest: str, database: str = "music_keyed") -> dict[str, DataFrame]:
    """Keyed-insert star: first record per song and artist, upserted users,
    exact-duration matches with gapless ids from 1."""
    staged = stage_songs(song_files, f"{dest}/staging_songs")
    create_tables(spark, database, M.STAR, dest)
    specs = {s.name: s for s in M.STAR}
    built = {
        "songs": M.songs_first_per_id(staged),
        "artists": M.artists_first_per_id(staged),
        "users": M.users_keyed(events),
        "time": M.time_keyed(events),
        "songplays": M.songplays_keyed(events, staged),
    }
    for name, df in built.items():
        _write(df, specs[name], f"{dest}/{name}")
    stored = {name: read_table(spark, f"{dest}/{name}", specs[name]) for name in built}
    gate(stored, specs)
    return stored


# ---------------------------------------------------------------- warehouse


def run_warehouse(spark: SparkSession, song_files: DataFrame, events: DataFrame, dest: str, database: str = "music_warehouse") -> dict[str, DataFrame]:
    """Warehouse star: staging tables replaced each run; songplays (left
    join, may multiply plays) and songs distributed by song, so that a join of
    the two by way of ``database`` moves no rows; time read from songplays."""
    staged = stage_songs(song_files, f"{dest}/staging_songs")
    write_overwrite(events, f"{dest}/staging_events")
    staged_events = spark.read.schema(events.schema).parquet(f"{dest}/staging_events")
    write_distributed(
        M.songplays_warehouse(staged_events, staged).select(*M.SONGPLAYS.columns),
        database,
        "songplays",
        f"{dest}/songplays",
        dist_key=["song_id"],
        sort_key=["start_time"],
    )
    songplays = read_table(spark, f"{dest}/songplays", M.SONGPLAYS)
    built = {
        "users": M.users_latest(staged_events),
        "songs": M.songs_distinct(staged),
        "artists": M.artists_distinct(staged),
        "time": M.time_from_fact(songplays),
    }
    specs = {s.name: s for s in M.STAR}
    write_distributed(built["songs"].select(*M.SONGS.columns), database, "songs", f"{dest}/songs", dist_key=["song_id"])
    for name in ("users", "artists", "time"):
        _write(built[name], specs[name], f"{dest}/{name}")
    stored = {name: read_table(spark, f"{dest}/{name}", specs[name]) for name in built}
    stored["songplays"] = songplays
    Q.raise_on_failure(Q.check_not_empty(stored), "not_empty")
    return stored


# ---------------------------------------------------------------- lake


def run_lake(spark: SparkSession, song_files: DataFrame, events: DataFrame, dest: str) -> dict[str, DataFrame]:
    """Parquet lake: every song record, inner-joined plays, partitioned writes."""
    staged = stage_songs(song_files, f"{dest}/staging_songs")
    # one directory per (year, artist): many small partitions, none large
    write_partitioned(M.songs_all(staged), f"{dest}/songs", LAKE_SONGS.partition_by, many_small=True)
    write_overwrite(M.artists_all(staged), f"{dest}/artists")
    write_overwrite(M.users_distinct(events), f"{dest}/users")
    write_partitioned(M.time_lake(events).select(*M.TIME.columns), f"{dest}/time", LAKE_TIME.partition_by)
    write_partitioned(M.songplays_lake(events, staged), f"{dest}/songplays", LAKE_SONGPLAYS.partition_by)
    stored = {
        "songs": read_small_partitions(spark, f"{dest}/songs", LAKE_SONGS),
        "artists": read_table(spark, f"{dest}/artists", M.ARTISTS),
        "users": read_table(spark, f"{dest}/users", M.USERS),
        "time": read_table(spark, f"{dest}/time", LAKE_TIME),
        "songplays": read_table(spark, f"{dest}/songplays", LAKE_SONGPLAYS),
    }
    Q.raise_if_empty(stored)
    return stored


# ---------------------------------------------------------------- scheduled


def file_hour(path_col: str = "src_file"):
    """'yyyy-MM-dd-HH' from a log file name such as 2018-11-01-02-events.json."""
    return F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2}-\d{2})-events", 1)


def normalize_hour(hour) -> str:
    if isinstance(hour, dt.datetime):
        return hour.strftime("%Y-%m-%d-%H")
    text = str(hour).strip().replace("T", "-").replace(" ", "-")
    return text[:13]


@contextmanager
def single_run(spark: SparkSession, folder: str, dead_after: float = 120):
    """Allow at most one active run: each puts a marker file into ``folder``
    and goes on only if it is the first.

    Beside the marker, a run writes a sign of life anew several times within
    ``dead_after`` seconds, however long it takes. Both files go when it ends,
    also when it fails. A killed run leaves them, and counts no more once its
    last sign is that old."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    name = f"{folder}/_run-{uuid.uuid4().hex}"
    marker, sign = hadoop.Path(f"{name}.lock"), hadoop.Path(f"{name}.alive")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ended = Event()

    def show_life() -> None:
        while not ended.wait(dead_after / 6):
            fs.create(sign, True).close()

    def dates(ending: str) -> dict[str, int]:
        return {f.getPath().getName().removesuffix(ending): f.getModificationTime() for f in fs.globStatus(hadoop.Path(f"{folder}/_run-*{ending}"))}

    fs.create(sign, True).close()
    fs.createNewFile(marker)
    living = Thread(target=show_life, daemon=True)
    living.start()
    try:
        signs, started = dates(".alive"), dates(".lock")
        own = marker.getName().removesuffix(".lock")
        first = min((start, run) for run, start in started.items() if max(start, signs.get(run, 0)) > started[own] - dead_after * 1000)
        if first[1] != own:
            raise RuntimeError(f"another run holds {folder}/{first[1]}.lock")
        yield
    finally:
        ended.set()
        living.join()
        fs.delete(marker, False)
        fs.delete(sign, False)


def run_hourly(spark: SparkSession, song_files: DataFrame, events: DataFrame, hour, dest: str) -> DataFrame:
    """Stage hour H's log files, append (replace on rerun) H's plays with
    hashed ids, reload users, songs, artists and time, gate on row counts, and
    return the plays appended for H."""
    h = normalize_hour(hour)
    with single_run(spark, dest):
        write_overwrite(events.where(file_hour("src_file") == h), f"{dest}/staging_events")
        staged_events = spark.read.schema(events.schema).parquet(f"{dest}/staging_events")
        staged = stage_songs(song_files, f"{dest}/staging_songs")
        fact = M.songplays_scheduled(staged_events, staged).withColumn("hour", F.lit(h))
        replace_period(fact, f"{dest}/songplays", {"hour": h})
        songplays = read_table(spark, f"{dest}/songplays", HOURLY_SONGPLAYS)
        specs = {s.name: s for s in M.STAR}
        reload = {
            "users": M.users_distinct(staged_events),
            "songs": M.songs_distinct(staged),
            "artists": M.artists_distinct(staged),
            "time": M.time_table(songplays, SUNDAY_0),
        }
        for name, df in reload.items():
            _write(df, specs[name], f"{dest}/{name}")
        stored = {name: read_table(spark, f"{dest}/{name}", specs[name]) for name in reload}
        appended = songplays.where(F.col("hour") == h)
        stored["songplays"] = appended
        Q.raise_on_failure(Q.check_not_empty(stored), "not_empty")
    return appended.drop("hour")


def run_table_loads(spark: SparkSession, staged_songs: DataFrame, events: DataFrame, dest: str, database: str) -> DataFrame:
    """Run the configured loads of the scheduled star twice over empty tables:
    (table_name, mode, rows_first, rows_second).

    ``append`` adds the query's rows, repeats included; ``reload`` puts them in
    place of the table's. Columns are filled by position.
    """
    specs = [replace(spec, schema=SCHEDULED_SONGPLAYS) if spec is M.SONGPLAYS else spec for spec in M.STAR]
    create_tables(spark, database, specs, dest, reset=True)
    staged_songs = freeze(staged_songs)
    loads = [
        ("songplays", "append", lambda: M.songplays_scheduled(events.where(file_hour("src_file") != ""), staged_songs)),
        ("users", "reload", lambda: M.users_distinct(events)),
        ("songs", "reload", lambda: M.songs_distinct(staged_songs)),
        ("artists", "reload", lambda: M.artists_distinct(staged_songs)),
        ("time", "reload", lambda: M.time_table(spark.table(f"{database}.songplays"), SUNDAY_0)),
    ]
    sizes = {name: [] for name, _, _ in loads}
    for _ in range(2):
        for name, mode, query in loads:
            table = f"{database}.{name}"
            if mode == "append":
                load_fact(query(), table)
            else:
                load_dimension(query(), table, truncate=True)
            sizes[name].append(spark.table(table).count())
    rows = [(name, mode, *sizes[name]) for name, mode, _ in loads]
    return spark.createDataFrame(rows, "table_name string, mode string, rows_first bigint, rows_second bigint")


def hours_present(events: DataFrame) -> DataFrame:
    return events.select(file_hour("src_file").alias("hour")).distinct()


# ---------------------------------------------------------------- comparison


def variant_counts(events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Fact rows, matched rows, users, time rows and Sunday number per variant.

    The scheduled variant is its hourly run over every hour present: each
    line belongs to exactly one hour, so the union of the hourly facts is
    the scheduled fact over all lines, computed here in one job.
    """
    staged = freeze(stage_song_files(song_files))  # each variant joins it
    p = M.plays(events)
    play_secs = p.select(M.from_epoch_ms_seconds("ts").alias("start_time")).distinct()
    sunday = F.lit(dt.date(2018, 11, 4))
    users = {
        "keyed": M.users_keyed(events),
        "warehouse": M.users_latest(events),
        "lake": M.users_distinct(events),
        "scheduled": M.users_distinct(events),
    }
    times = {
        "keyed": M.time_keyed(events),
        # Left joins keep every play, so the fact's seconds are the plays' seconds.
        "warehouse": play_secs,
        "lake": M.time_lake(events),
        "scheduled": play_secs,
    }
    parts = []
    for variant in ("keyed", "warehouse", "lake", "scheduled"):
        v = F.lit(variant).alias("variant")
        facts = M.fact_counts(events, staged, variant)
        both = [F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in ("songplays", "matched")]
        parts.append(facts.select(v, F.inline(F.array(*both))))
        parts.append(users[variant].agg(F.count(F.lit(1)).alias("value")).select(v, F.lit("users").alias("metric"), "value"))
        parts.append(times[variant].agg(F.count(F.lit(1)).alias("value")).select(v, F.lit("time_rows").alias("metric"), "value"))
    metrics = parts[0]
    for part in parts[1:]:
        metrics = metrics.unionByName(part)
    names = ["songplays", "matched", "users", "time_rows"]
    wide = metrics.groupBy("variant").pivot("metric", names).agg(F.first("value"))
    sunday_no = None
    for variant, convention in M.VARIANT_WEEKDAY.items():
        number = weekday_number(sunday, convention)
        sunday_no = (F.when(F.col("variant") == variant, number) if sunday_no is None
                     else sunday_no.when(F.col("variant") == variant, number))
    return wide.select(
        "variant", *[F.col(n).cast("bigint").alias(n) for n in names], sunday_no.cast("int").alias("sunday")
    )


__all__ = [
    "HOURLY_SONGPLAYS",
    "LAKE_SONGPLAYS",
    "SONG_COLUMNS",
    "run_hourly",
    "run_keyed",
    "run_lake",
    "run_table_loads",
    "run_warehouse",
    "variant_counts",
]

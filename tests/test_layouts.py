"""Stored layouts spare lookups other buckets, and joins their shuffle."""

from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import functions as F

from starline.operators.sinks import (
    TableSpec,
    create_database,
    create_tables,
    read_small_partitions,
    write_distributed,
    write_partitioned,
    write_query_table,
)
from starline.plans import listening_reports as R
from starline.plans import lookups as LK

PLAYS = [(u, s, i, f"artist {u}", f"song {i}", "Ann", "Lee") for u in range(12) for s in range(5) for i in range(3)]


@contextmanager
def setting(spark, name, value):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    yield
    spark.conf.set(name, before)


def plan(df):
    return df._jdf.queryExecution().toString()


def test_lookup_by_two_columns_reads_one_bucket(spark, scratch_dir):
    spec = LK.PLAYS_BY_USER_SESSION
    create_tables(spark, "layout_lookups", [spec], scratch_dir, reset=True)
    write_query_table(spark.createDataFrame(PLAYS, spec.struct), "layout_lookups", spec, f"{scratch_dir}/{spec.name}", buckets=8)
    table = spark.table(f"layout_lookups.{spec.name}")
    found = LK.session_playlist(table, 7, 3)
    with setting(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"):  # else the plan doesn't tell
        assert "SelectedBucketsCount: 1 out of 8" in plan(LK.session_playlist(table, 7, 3))
    assert [tuple(r) for r in found.collect()] == [(i, "artist 7", f"song {i}", "Ann", "Lee") for i in range(3)]
    assert LK.session_playlist(table, 99, 3).count() == LK.session_playlist(table, None, 3).count() == 0


def test_tables_in_the_same_buckets_join_where_they_lie(spark, scratch_dir):
    songs = [("s1", "One", "a1"), ("s2", "Two", "a1"), ("s2", "Two again", "a1"), ("s3", "Unplayed", "a2"), (None, "No id", "a2")]
    plays = [("s1", 1), ("s1", 1), ("s1", 2), ("s2", 3), (None, 4), (None, 4)] + [("s4", u) for u in range(50)]
    create_database(spark, "layout_joins", scratch_dir)
    write_distributed(spark.createDataFrame(songs, "song_id string, title string, artist_id string"), "layout_joins", "songs", f"{scratch_dir}/songs", ["song_id"], buckets=4)
    write_distributed(spark.createDataFrame(plays, "song_id string, user_id bigint"), "layout_joins", "songplays", f"{scratch_dir}/songplays", ["song_id"], ["user_id"], buckets=4)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = R.song_plays(spark.table("layout_joins.songs"), spark.table("layout_joins.songplays"))
        assert "Join" in plan(found) and "Exchange" not in plan(found)
        rows = {r.title: (r.plays, r.listeners) for r in found.collect()}
    assert rows == {"One": (3, 2), "Two": (1, 1), "Two again": (1, 1), "Unplayed": (0, 0), "No id": (0, 0)}
    assert found.agg(F.sum("plays")).first()[0] == 5


def test_rows_of_a_user_lie_together_in_each_file(spark, scratch_dir):
    rows = spark.range(600).select((F.col("id") % 2).cast("int").alias("part"), F.pmod(F.hash("id"), F.lit(7)).alias("user"), "id")
    write_partitioned(rows.repartition(5), f"{scratch_dir}/t", ("part",), sort_by=("user",))
    files = {}
    for row in spark.read.parquet(f"{scratch_dir}/t").select(F.input_file_name().alias("file"), "user", "part", "id").collect():
        files.setdefault(row.file, []).append(row)
    assert all([r.user for r in kept] == sorted(r.user for r in kept) for kept in files.values())
    assert sorted((r.part, r.id) for kept in files.values() for r in kept) == sorted((i % 2, i) for i in range(600))


def test_many_small_partitions_are_written_as_spark_writes_them(spark, scratch_dir):
    odd = ["a b", "a+b", "a/b=c%20", "x:y?#", "[q]{r}^", "\"'*\\", "tab\t", "", None, "007"]
    rows = spark.createDataFrame(
        [(i, f"title {i}" if i % 3 else None, odd[i % len(odd)], i % 2 or None, i / 4) for i in range(200)] + [(None, "popular", "p", 3, 0.5)] * 12000,
        "id long, title string, artist string, year int, length double",
    )
    by = ("artist", "year")
    rows.write.partitionBy(*by).parquet(f"{scratch_dir}/plain")
    for _ in range(2):  # the second run replaces the first
        write_partitioned(rows, f"{scratch_dir}/t", by, many_small=True)
    plain, stored = (spark.read.schema(rows.schema).parquet(f"{scratch_dir}/{name}") for name in ("plain", "t"))
    spec = TableSpec("t", "id bigint, title string, artist string, year int, length double", partition_by=by)
    plain = plain.select(*spec.columns)
    for read in (stored.select(*spec.columns), read_small_partitions(spark, f"{scratch_dir}/t", spec), read_small_partitions(spark, f"{scratch_dir}/plain", spec)):
        assert read.schema == plain.schema
        assert read.exceptAll(plain).isEmpty() and plain.exceptAll(read).isEmpty()
    names = [{str(p.relative_to(f"{scratch_dir}/{name}")) for p in Path(scratch_dir, name).rglob("*=*")} for name in ("plain", "t")]
    assert names[0] == names[1]
    assert Path(scratch_dir, "t", "_SUCCESS").exists()
    # No checksum files: each would take a process of its own.
    assert {p.suffix for p in Path(scratch_dir, "t").glob("*/*/*")} == {".parquet"}

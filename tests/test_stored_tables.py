"""Jobs write the tables that other jobs and users expect to find, in their layout."""

import pytest
from conftest import data_dir

from starline.plans import jobs
from starline.plans import lookups as LK
from starline.session import job_dir


def folders(spark, path):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()
    return {f.path.rsplit("/", 2)[-2].split("=")[0] for f in files}


@pytest.mark.parametrize(
    ("name", "table", "folder"),
    [
        ("immigration_info", "immigration_info", "state_code"),
        ("time_lake", "time", "month"),
        ("log_quarantine", "log_lines", "reason"),
        ("song_quarantine", "song_lines", "reason"),
        ("country_codes", "country_codes", "country_codes"),
        ("demographics", "demographics", "demographics"),
    ],
)
def test_tables_are_stored(spark, name, table, folder):
    source = data_dir("odd")
    returned = getattr(jobs, name)(spark, source)
    path = f"{job_dir(spark, name, source)}/{table}"
    assert folders(spark, path) == {folder}
    stored = spark.read.parquet(path)
    if folder == "reason":
        stored = stored.where("reason is not null")
    assert stored.count() == returned.count() > 0
    # A second run gives the same rows.
    ids = [c for c in returned.columns if c.endswith("_id") and c != "cic_id"]
    again = getattr(jobs, name)(spark, source).drop(*ids)
    assert again.exceptAll(spark.read.schema(returned.schema).parquet(path).where("reason is not null" if folder == "reason" else "true").select(*again.columns)).isEmpty()


RECORDS = [
    # path, record_no, ts, artist, firstName, lastName, itemInSession, length, sessionId, song, userId
    ("f1", 0, "10", "Ann", "F", "L", "1", "1.5", "5", "Sun", "7"),
    ("f1", 1, "9", "Bob", "F", "L", "1", "2.5", "5", "Moon", "7"),  # written before the first
    ("f2", 0, "10", "Cat", "G", "L", "2", "3.5", "5", "Sun", "8"),
    ("f2", 1, "11", "Dan", "H", "L", "", "4.5", "5", "Sun", "8"),  # no position
    ("f2", 2, "x", "Eve", "I", "L", "3", "5.5", "6", None, None),
]


def test_lookup_tables_keep_the_last_write(spark, scratch_dir):
    columns = "path string, record_no int, ts string, artist string, firstName string, lastName string, itemInSession string, length string, sessionId string, song string, userId string"
    records = spark.createDataFrame([tuple(None if v == "" else v for v in r) for r in RECORDS], columns)
    for _ in range(2):  # a second load changes nothing
        sizes = LK.load_tables(spark, records, "lookup_rules", scratch_dir)
        assert {r.table_name: r.rows for r in sizes.collect()} == {"plays_by_session": 3, "plays_by_user_session": 2, "users_by_song": 3}
    by_session = spark.table("lookup_rules.plays_by_session")
    assert [tuple(r) for r in LK.song_at_position(by_session, 5, 1).collect()] == [("Ann", "Sun", 1.5)]
    playlist = LK.session_playlist(spark.table("lookup_rules.plays_by_user_session"), 7, 5)
    assert [tuple(r) for r in playlist.collect()] == [(1, "Ann", "Sun", "F", "L")]
    listeners = LK.listeners_of_song(spark.table("lookup_rules.users_by_song"), "Sun")
    assert [tuple(r) for r in listeners.collect()] == [(7, "F", "L"), (8, "H", "L")]

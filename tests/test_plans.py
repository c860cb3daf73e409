"""Physical plans of the main jobs: no Python UDF, no cartesian product and
no window without a partition over fact data."""

import pytest
from conftest import data_dir

from starline.plans import jobs
from starline.plans import music as M
from starline.sources.songs import stage_song_files


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    source = data_dir("sf0.001")
    return jobs.read_input(spark, source, "listen_log"), stage_song_files(jobs.read_input(spark, source, "song_files"))


@pytest.mark.parametrize(
    "build",
    [
        lambda log, songs: M.songplays_warehouse(log, songs),
        lambda log, songs: M.songplays_lake(log, songs),
        lambda log, songs: M.songplays_scheduled(log, songs),
        lambda log, songs: M.users_keyed(log),
        lambda log, songs: M.users_latest(log),
        lambda log, songs: M.time_keyed(log),
    ],
)
def test_fact_plans_stay_in_the_jvm(inputs, build):
    log, songs = inputs
    text = plan(build(log, songs))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # the only window allowed is the offset scan over one row per partition of a sequence id
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert all("_seq_part" in line for line in windows), windows


def test_scans_prune_columns_and_push_filters(inputs):
    log, _ = inputs
    text = plan(M.users_distinct(log))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in text
    assert "ReadSchema: struct<firstName:string,gender:string,lastName:string,level:string,page:string,userId:string>" in text

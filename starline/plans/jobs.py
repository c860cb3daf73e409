"""Named jobs: each takes a Spark session and the folder holding the input
tables (one Parquet dataset per table name) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that write
tables write them below :func:`starline.session.job_dir`, in a folder of
their own per input folder; jobs with parameters take them as keyword
arguments and, when called with none, choose them from the data as
described in each docstring.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators import quality as Q
from starline.operators.sinks import TableSpec, read_table, write_csv_quoted, write_overwrite, write_partitioned
from starline.plans import daily_listeners as DL
from starline.plans import incremental as INC
from starline.plans import listening_reports as R
from starline.plans import lookups as LK
from starline.plans import music as M
from starline.plans import music_pipeline as MP
from starline.plans import recommendations as RC
from starline.plans import travel as T
from starline.plans import travel_days as TD
from starline.plans import travel_pipeline as TP
from starline.plans import user_erasure as UE
from starline.session import freeze, job_dir, path_exists, use_utc
from starline.sources import event_csv as EC
from starline.sources import labels as LB
from starline.sources import logs as L
from starline.sources import schemas as SC
from starline.sources import songs as S
from starline.sources.files import query_views


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _start(spark: SparkSession) -> None:
    use_utc(spark)


def _stored_partitioned(rows: DataFrame, job: str, source: str, spec: TableSpec) -> DataFrame:
    """Replace the job's table, laid out by the spec's partition columns, and return it as stored."""
    path = f"{job_dir(rows.sparkSession, job, source)}/{spec.name}"
    write_partitioned(rows.select(*spec.columns), path, spec.partition_by)
    return read_table(rows.sparkSession, path, spec)


def _stored_if_absent(rows: DataFrame, job: str, source: str, spec: TableSpec) -> DataFrame:
    """Write the job's table if there is none, and return it as stored. An
    earlier table stays as it is; the rows as built now are then returned."""
    path = f"{job_dir(rows.sparkSession, job, source)}/{spec.name}"
    rows = rows.select(*spec.columns)
    if path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        return rows
    write_overwrite(rows, path)
    return read_table(rows.sparkSession, path, spec)


# ---------------------------------------------------------------- staging


def _stored_song_lines(spark: SparkSession, source: str, job: str) -> DataFrame:
    """Song file lines, parsed once and stored by the reason for which staging
    rejects them: those without one are staged, the other folders are the quarantine."""
    path = f"{job_dir(spark, job, source)}/song_lines"
    parsed = S.parse_song_files(read_input(spark, source, "song_files"))
    parsed.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def stage_song_files(spark: SparkSession, source: str) -> DataFrame:
    """Song records (path, line, ten typed song keys) as staged; other lines go to quarantine."""
    _start(spark)
    return S.staged_songs(_stored_song_lines(spark, source, "stage_song_files"))


def song_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Song file lines that are not JSON objects or lack a song_id, with the reason, as stored."""
    _start(spark)
    return S.quarantined_songs(_stored_song_lines(spark, source, "song_quarantine"))


def stage_listen_events(spark: SparkSession, source: str) -> DataFrame:
    """Newly delivered log lines parsed into typed events; the others go to quarantine."""
    _start(spark)
    return L.staged_events(_stored_log_lines(spark, source, "stage_listen_events"))


def _stored_log_lines(spark: SparkSession, source: str, job: str) -> DataFrame:
    """Delivered log lines, parsed once and stored by the reason for which staging
    rejects them: those without one are staged, the other folders are the quarantine."""
    path = f"{job_dir(spark, job, source)}/log_lines"
    parsed = L.parse_log_lines(read_input(spark, source, "log_drops"))
    parsed.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def log_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Log lines that staging rejects, with the reason, as stored beside the staged events."""
    _start(spark)
    return L.quarantined_lines(_stored_log_lines(spark, source, "log_quarantine"))


def stage_run_files(spark: SparkSession, source: str, day=None, template: str = L.RUN_FILES, json_paths=None) -> DataFrame:
    """Stage the log files of one day's run, which a path template finds, in
    place of those of the run before. Without ``day``, the earliest one with files."""
    _start(spark)
    lines = read_input(spark, source, "log_drops")
    day = day or L.earliest_run(lines, template)
    staged = L.stage_run(lines, template, day, json_paths)
    path = f"{job_dir(spark, 'stage_run_files', source)}/staging_events"
    write_overwrite(staged, path)
    return spark.read.schema(staged.schema).parquet(path)


def stage_log_json_paths(spark: SparkSession, source: str, json_paths=L.DEFAULT_JSON_PATHS) -> DataFrame:
    """Staging by an ordered list of JSON paths, replacing the staging table."""
    _start(spark)
    dest = job_dir(spark, "stage_log_json_paths", source)
    staged = L.stage_log_json_paths(read_input(spark, source, "log_drops"), json_paths)
    write_overwrite(staged, f"{dest}/staging_events")
    return spark.read.schema(staged.schema).parquet(f"{dest}/staging_events")


# ---------------------------------------------------------------- dimensions


def _songs(spark, source):
    return S.stage_song_files(read_input(spark, source, "song_files"))


def _log(spark, source):
    return read_input(spark, source, "listen_log")


def songs_first_per_id(spark: SparkSession, source: str) -> DataFrame:
    """Song dimension, insert-ignore: the first record (by path, line) per song_id."""
    _start(spark)
    return M.songs_first_per_id(_songs(spark, source))


def songs_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Song dimension as distinct song attribute tuples."""
    _start(spark)
    return M.songs_distinct(_songs(spark, source))


def artists_first_per_id(spark: SparkSession, source: str) -> DataFrame:
    """Artist dimension, insert-ignore: the first record per artist_id."""
    _start(spark)
    return M.artists_first_per_id(_songs(spark, source))


def artists_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Artist dimension as distinct artist attribute tuples."""
    _start(spark)
    return M.artists_distinct(_songs(spark, source))


def users_keyed(spark: SparkSession, source: str) -> DataFrame:
    """User dimension, upsert: first name and gender, last level."""
    _start(spark)
    return M.users_keyed(_log(spark, source))


def users_latest(spark: SparkSession, source: str) -> DataFrame:
    """User dimension from each user's latest event on any page."""
    _start(spark)
    return M.users_latest(_log(spark, source))


def users_distinct(spark: SparkSession, source: str) -> DataFrame:
    """User dimension as distinct user attribute tuples from plays."""
    _start(spark)
    return M.users_distinct(_log(spark, source))


def time_keyed(spark: SparkSession, source: str) -> DataFrame:
    """Seconds with a play; Monday is weekday 0."""
    _start(spark)
    return M.time_keyed(_log(spark, source))


def time_lake(spark: SparkSession, source: str) -> DataFrame:
    """Seconds with a play, stored by year and month; Sunday is weekday 1."""
    _start(spark)
    return _stored_partitioned(M.time_lake(_log(spark, source)), "time_lake", source, MP.LAKE_TIME)


def time_from_fact(spark: SparkSession, source: str) -> DataFrame:
    """Seconds present in the warehouse fact; Sunday is weekday 0."""
    _start(spark)
    return M.time_from_fact(M.warehouse_fact_seconds(_log(spark, source), _songs(spark, source)))


def song_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Songs joined to their artists: what plays are matched against."""
    _start(spark)
    staged = _songs(spark, source)
    return M.catalog(staged).select(
        "song_id", "title", "artist_id", "year", "duration", "name", "location", "latitude", "longitude"
    )


# ---------------------------------------------------------------- stars


def _database(prefix: str, dest: str) -> str:
    """A catalog database per job folder, so tables never point elsewhere."""
    return f"{prefix}_{dest.rsplit('/', 1)[-1]}"


def _run_keyed(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    dest = job_dir(spark, "music_star_keyed", source)
    return MP.run_keyed(
        spark, read_input(spark, source, "song_files"), _log(spark, source), dest, _database("music_keyed", dest)
    )


def music_star_keyed(spark: SparkSession, source: str) -> DataFrame:
    """Build, write and check the keyed star; return its songplays."""
    _start(spark)
    return _run_keyed(spark, source)["songplays"]


def songplays_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Health report of the keyed fact: plays, plays matched to a song and users of each hour that has plays."""
    _start(spark)
    return R.plays_by_hour(M.keyed_fact_rows(_log(spark, source), _songs(spark, source)))


def song_charts_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Every matched song ranked by its plays in each week, Monday to Sunday."""
    _start(spark)
    staged = freeze(_songs(spark, source))
    return R.song_charts_weekly(M.keyed_fact_rows(_log(spark, source), staged), M.catalog(staged))


def unmatched_songs(spark: SparkSession, source: str) -> DataFrame:
    """Songs that were played but are not in the catalog as logged, and why."""
    _start(spark)
    return R.unmatched_songs(_log(spark, source), freeze(M.catalog(_songs(spark, source))))


def song_match_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Catalog songs that resemble each played but unmatched song, to mend titles and artists by."""
    _start(spark)
    catalog = freeze(M.catalog(_songs(spark, source)))
    return RC.match_suggestions(freeze(R.unmatched_songs(_log(spark, source), catalog)), catalog)


def songs_to_play_next(spark: SparkSession, source: str, song_id: str | None = None) -> DataFrame:
    """Songs to play after another, scored by how closely listeners connect them. Without
    ``song_id``, the one with most plays (lowest id on a tie)."""
    _start(spark)
    staged = freeze(_songs(spark, source))
    facts = freeze(M.keyed_fact_rows(_log(spark, source), staged).select("song_id", "user_id"))
    return RC.songs_to_play_next(facts, M.catalog(staged), song_id)


def listeners_over_days(spark: SparkSession, source: str) -> DataFrame:
    """Distinct listeners of each day, and of the week and 30 days up to it, from stored daily summaries."""
    _start(spark)
    path = f"{job_dir(spark, 'listeners_over_days', source)}/days"
    DL.store_days(M.keyed_fact_rows(_log(spark, source), _songs(spark, source)), path)
    return DL.trailing_listeners(spark.read.schema("users binary, day date").parquet(path))


def user_level_history(spark: SparkSession, source: str) -> DataFrame:
    """Each user's subscription levels over time: one row for each unbroken period."""
    _start(spark)
    return R.user_level_history(_log(spark, source))


def scheduled_table_loads(spark: SparkSession, source: str) -> DataFrame:
    """Load the scheduled star's tables twice, appending plays and reloading the rest; their sizes after each run."""
    _start(spark)
    dest = job_dir(spark, "scheduled_table_loads", source)
    return MP.run_table_loads(spark, _songs(spark, source), _log(spark, source), dest, _database("music_loads", dest))


def music_star_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Build, write and check the warehouse star; return its songplays."""
    _start(spark)
    dest = job_dir(spark, "music_star_warehouse", source)
    return MP.run_warehouse(
        spark, read_input(spark, source, "song_files"), _log(spark, source), dest, _database("music_warehouse", dest)
    )["songplays"]


def warehouse_song_plays(spark: SparkSession, source: str) -> DataFrame:
    """Each song of the warehouse star with its number of plays and of listeners."""
    _start(spark)
    dest = job_dir(spark, "warehouse_song_plays", source)
    database = _database("music_song_plays", dest)
    MP.run_warehouse(spark, read_input(spark, source, "song_files"), _log(spark, source), dest, database)
    return R.song_plays(spark.table(f"{database}.songs"), spark.table(f"{database}.songplays"))


def music_star_lake(spark: SparkSession, source: str) -> DataFrame:
    """Build, write and check the lake star; return its songplays."""
    _start(spark)
    dest = job_dir(spark, "music_star_lake", source)
    return MP.run_lake(spark, read_input(spark, source, "song_files"), _log(spark, source), dest)["songplays"]


def user_erasure(spark: SparkSession, source: str, user_ids=None) -> DataFrame:
    """Store the lake's plays and users and the staged log, erase users from them, and count
    the rows that went and stayed. Without ``user_ids``, everyone who confirmed a cancellation is erased."""
    _start(spark)
    log = read_input(spark, source, "listen_log")
    dest = job_dir(spark, "user_erasure", source)
    UE.store_listener_tables(spark, read_input(spark, source, "song_files"), log, dest)
    users = UE.cancelled_users(log) if user_ids is None else spark.createDataFrame([(user,) for user in user_ids], "user_id bigint")
    return UE.erase_users(spark, dest, users)


def music_star_hourly(spark: SparkSession, source: str, hour=None) -> DataFrame:
    """One scheduled hourly run. Without ``hour``, the earliest hour present
    in the log is loaded."""
    _start(spark)
    log = _log(spark, source)
    if hour is None:
        hour = MP.hours_present(log).where(F.col("hour") != "").agg(F.min("hour")).first()[0]
    dest = job_dir(spark, "music_star_hourly", source)
    return MP.run_hourly(spark, read_input(spark, source, "song_files"), log, hour, dest)


def who_played_what(spark: SparkSession, source: str) -> DataFrame:
    """Plays of the keyed star with the user's name and the song's title."""
    _start(spark)
    star = _run_keyed(spark, source)
    return (
        star["songplays"]
        .join(star["songs"].select("song_id", "title", F.col("artist_id").alias("_song_artist")), "song_id")
        .join(star["users"].select("user_id", "first_name", "last_name", "gender"), "user_id")
        .select(
            "songplay_id",
            "start_time",
            "user_id",
            "first_name",
            "last_name",
            "gender",
            "title",
            F.col("_song_artist").alias("artist_id"),
        )
    )


def music_variant_counts(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows, matched plays, users, time rows and Sunday number of the
    four variants on the same input."""
    _start(spark)
    return MP.variant_counts(_log(spark, source), read_input(spark, source, "song_files"))


# ---------------------------------------------------------------- checks


def row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows of each staging input and each stored table of the keyed star."""
    _start(spark)
    star = _run_keyed(spark, source)
    tables = {
        "staging_songs": _songs(spark, source),
        "staging_events": _log(spark, source),
        **{name: star[name] for name in ("songplays", "users", "songs", "artists", "time")},
    }
    return Q.row_counts(tables)


def not_null_check(spark: SparkSession, source: str) -> DataFrame:
    """Nulls in the required columns of the stored keyed star."""
    _start(spark)
    star = _run_keyed(spark, source)
    return Q.check_not_null(
        [
            ("songs", star["songs"], ["title", "duration"]),
            ("artists", star["artists"], ["name"]),
            ("songplays", star["songplays"], ["start_time", "user_id"]),
        ]
    )


def primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Uniqueness and non-nullness of the declared keys of the stored lake star."""
    _start(spark)
    dest = job_dir(spark, "music_star_lake", source)
    star = MP.run_lake(spark, read_input(spark, source, "song_files"), _log(spark, source), dest)
    keys = {"songs": ["song_id"], "artists": ["artist_id"], "users": ["user_id"], "time": ["start_time"], "songplays": ["songplay_id"]}
    return Q.check_primary_key([(name, star[name], cols) for name, cols in keys.items()])


def star_sql_report(spark: SparkSession, source: str, sql: str = R.PLAYS_WITH_SUBTOTALS) -> DataFrame:
    """The result of any query over the keyed star's tables, which it knows as songplays, users,
    songs, artists and time; by default, plays by level, gender and weekday with subtotals."""
    _start(spark)
    star = _run_keyed(spark, source)
    return query_views(spark, sql, **{spec.name: star[spec.name] for spec in M.STAR})


def inferred_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Columns and types found in each delivered source, to notice a changed delivery before it is loaded."""
    _start(spark)
    songs = read_input(spark, source, "song_files").where(F.col("path").rlike(r"^song_data(/[^/]*){3}/[^/]*\.json$"))
    found = {
        "song_files": SC.json_columns(songs.select(F.explode(F.split("body", r"\r?\n")).alias("raw"))),
        "log_drops": SC.json_columns(read_input(spark, source, "log_drops")),
        "event_csv": SC.csv_columns(read_input(spark, source, "event_csv")),
        "city_demo": SC.delimited_columns(read_input(spark, source, "city_demo")),
    }
    rows = [columns.select(F.lit(name).alias("source"), "column_name", "type", "filled") for name, columns in found.items()]
    return reduce(DataFrame.unionByName, rows)


def sql_checks(spark: SparkSession, source: str, checks=None) -> DataFrame:
    """Configured SQL checks over the stored keyed star, each comparing the
    first cell of a query with an expected value; raises if one fails. The
    star's tables are visible to the checks as temporary views of their own
    names."""
    _start(spark)
    star = _run_keyed(spark, source)
    names = ("time", "songs", "artists", "users", "songplays")
    for name in names:
        star[name].createOrReplaceTempView(name)
    if checks is None:
        checks = [
            {"table_name": name, "test_sql": f"SELECT COUNT(*) FROM {name}", "comparison": ">", "expected": 0}
            for name in names
        ]
    result = Q.check_sql(spark, checks)
    Q.raise_on_failure(result, "sql check")
    return result.select("table_name", "test_sql", "comparison", "expected", "observed", "passed")


# ---------------------------------------------------------------- travel


def _labels(spark, source):
    return LB.value_labels(read_input(spark, source, "label_text"))


def value_labels(spark: SparkSession, source: str) -> DataFrame:
    """(format, code, label) from every value block of the label program."""
    _start(spark)
    return _labels(spark, source)


def country_codes(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _stored_if_absent(LB.country_codes(_labels(spark, source)), "country_codes", source, T.COUNTRY_CODES)


def port_codes(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _stored_if_absent(LB.port_codes(_labels(spark, source)), "port_codes", source, T.PORT_CODES)


def state_codes(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _stored_if_absent(LB.state_codes(_labels(spark, source)), "state_codes", source, T.STATE_CODES)


def unknown_codes(spark: SparkSession, source: str) -> DataFrame:
    """Country, port, state and travel-mode codes of arrivals that the label program doesn't explain."""
    _start(spark)
    return T.unknown_codes(_arrivals(spark, source), _labels(spark, source))


def visitors_present(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Visitors in the country on each day of a year."""
    _start(spark)
    return TD.visitors_present(T.immigration_info(_arrivals(spark, source)), year)


def arrival_temperatures(spark: SparkSession, source: str) -> DataFrame:
    """Arrivals by destination city and day, with the latest temperature for that time of year."""
    _start(spark)
    temperature = T.temperature_us(read_input(spark, source, "city_temps"))
    return TD.arrival_temperatures(T.immigration_info(_arrivals(spark, source)), LB.port_codes(_labels(spark, source)), temperature)


def country_code_search(spark: SparkSession, source: str, text: str = "") -> DataFrame:
    """Country codes whose label contains ``text`` (every code for '')."""
    _start(spark)
    return T.country_code_search(LB.country_codes(_labels(spark, source)), text)


def _arrivals(spark, source):
    return read_input(spark, source, "arrivals")


def immigration_info(spark: SparkSession, source: str) -> DataFrame:
    """Distinct arrival records, stored by state code."""
    _start(spark)
    return _stored_partitioned(T.immigration_info(_arrivals(spark, source)), "immigration_info", source, T.IMMIGRATION_INFO)


def immigration_personal(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _stored_if_absent(T.immigration_personal(_arrivals(spark, source)), "immigration_personal", source, T.IMMIGRATION_PERSONAL)


def immigration_airline(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _stored_if_absent(T.immigration_airline(_arrivals(spark, source)), "immigration_airline", source, T.IMMIGRATION_AIRLINE)


def temperature_us(spark: SparkSession, source: str, country: str = T.DEFAULT_COUNTRY) -> DataFrame:
    _start(spark)
    rows = T.temperature_us(read_input(spark, source, "city_temps"), country)
    return _stored_if_absent(rows, f"temperature/{quote(country, safe='')}", source, T.TEMPERATURE)


def demographics(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _stored_if_absent(T.demographics(read_input(spark, source, "city_demo")), "demographics", source, T.DEMOGRAPHICS)


def demographics_population(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return T.demographics_population(read_input(spark, source, "city_demo"))


def demographics_statistics(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return T.demographics_statistics(read_input(spark, source, "city_demo"))


def _busiest_citizenship(arrivals: DataFrame):
    """The citizenship with most arrival records (lowest code on a tie) and,
    for it, the port with most records (lowest code on a tie)."""
    c = (
        arrivals.where(F.col("i94cit").isNotNull() & ~F.isnan("i94cit"))
        .groupBy("i94cit").count()
        .orderBy(F.desc("count"), "i94cit").first()[0]
    )
    p = (
        arrivals.where(F.col("i94cit") == c)
        .groupBy("i94port").count()
        .orderBy(F.desc("count"), "i94port").first()[0]
    )
    return c, p


def visitors_by_year(spark: SparkSession, source: str, country=None, port=None) -> DataFrame:
    """Arrival records per year for one citizenship at one port. Without
    parameters: the busiest citizenship and its busiest port."""
    _start(spark)
    arrivals = _arrivals(spark, source)
    if country is None or port is None:
        c, p = _busiest_citizenship(arrivals)
        country = c if country is None else country
        port = p if port is None else port
    return T.visitors_by_year(T.immigration_info(arrivals), T.immigration_personal(arrivals), country, port)


def visitors_by_city(spark: SparkSession, source: str, country=None) -> DataFrame:
    """Arrival records per port city label for one citizenship (default: the busiest)."""
    _start(spark)
    arrivals = _arrivals(spark, source)
    if country is None:
        country, _ = _busiest_citizenship(arrivals)
    return T.visitors_by_city(
        T.immigration_info(arrivals), T.immigration_personal(arrivals), LB.port_codes(_labels(spark, source)), country
    )


def top_airlines(spark: SparkSession, source: str, k: int = 1) -> DataFrame:
    _start(spark)
    return T.top_airlines(T.immigration_airline(_arrivals(spark, source)), k)


def peak_month_temperature(spark: SparkSession, source: str, city: str | None = None) -> DataFrame:
    _start(spark)
    return T.peak_month_temperature(
        T.immigration_info(_arrivals(spark, source)),
        LB.port_codes(_labels(spark, source)),
        T.temperature_us(read_input(spark, source, "city_temps")),
        city,
    )


def foreign_born_in_top_cities(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    _start(spark)
    labels = _labels(spark, source)
    return T.foreign_born_in_top_cities(
        T.immigration_info(_arrivals(spark, source)),
        LB.port_codes(labels),
        LB.state_codes(labels),
        T.demographics(read_input(spark, source, "city_demo")),
        k,
    )


def arrivals_profile(spark: SparkSession, source: str) -> DataFrame:
    """count, mean, stddev, min, exact interpolated quartiles and max of every numeric column."""
    _start(spark)
    return T.arrivals_profile(_arrivals(spark, source))


def arrivals_profile_approx(spark: SparkSession, source: str) -> DataFrame:
    """The same with approximate quartiles from a mergeable sketch."""
    _start(spark)
    return T.arrivals_profile_approx(_arrivals(spark, source))


def _travel_dest(spark, source):
    return job_dir(spark, "travel_warehouse", source)


def travel_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Build, write and check the eight travel tables; one row per table with its size."""
    _start(spark)
    return TP.run_warehouse(
        spark,
        _arrivals(spark, source),
        read_input(spark, source, "label_text"),
        read_input(spark, source, "city_temps"),
        read_input(spark, source, "city_demo"),
        _travel_dest(spark, source),
    )


def tables_not_empty(spark: SparkSession, source: str) -> DataFrame:
    """Gate that every stored travel table holds a row; raises naming the first empty one."""
    _start(spark)
    travel_warehouse(spark, source)
    stored = TP.read_stored(spark, _travel_dest(spark, source))
    return Q.raise_on_failure(Q.check_not_empty(stored), "not_empty")


def schema_check(spark: SparkSession, source: str) -> DataFrame:
    """Declared versus stored column types of every travel table."""
    _start(spark)
    travel_warehouse(spark, source)
    return TP.schema_report(spark, _travel_dest(spark, source))


def arrivals_landing(spark: SparkSession, source: str) -> DataFrame:
    """Usable arrival records landed as Parquet by year and month; the rest quarantined."""
    _start(spark)
    return TP.land_arrivals(spark, _arrivals(spark, source), job_dir(spark, "arrivals_landing", source))


def _month_append(spark: SparkSession, source: str, spec: TableSpec, job: str, month) -> DataFrame:
    """Store all other months of arrivals, then load one month of 2016 into the same table."""
    arrivals, dest = _arrivals(spark, source), job_dir(spark, job, source)
    others = arrivals.where(~((F.col("i94yr") == 2016.0) & (F.col("i94mon") == float(month))))
    TP.load_all_months(spark, others, dest, spec)
    return TP.load_month(spark, arrivals, dest, spec, 2016.0, float(month))


def travel_monthly_append(spark: SparkSession, source: str, month=None) -> DataFrame:
    """Load one month of 2016 arrivals into the stored arrivals fact, after
    the other months; return that month's stored rows. Without ``month``, the
    latest month of 2016 present."""
    _start(spark)
    if month is None:
        known = (F.col("i94yr") == 2016.0) & ~F.isnan("i94mon")
        month = _arrivals(spark, source).where(known).agg(F.max("i94mon")).first()[0]
    stored = _month_append(spark, source, TP.MONTHLY_INFO, "travel_monthly_append", month)
    return stored.where((F.col("year") == 2016.0) & (F.col("month") == float(month)))


def personal_monthly_append(spark: SparkSession, source: str, month=4) -> DataFrame:
    """Load one month of 2016 into the stored travellers, which keep their other months; return the table."""
    _start(spark)
    return _month_append(spark, source, TP.MONTHLY_PERSONAL, "personal_monthly_append", month)


def airline_monthly_append(spark: SparkSession, source: str, month=4) -> DataFrame:
    """Load one month of 2016 into the stored flight records, which keep their other months; return the table."""
    _start(spark)
    return _month_append(spark, source, TP.MONTHLY_AIRLINE, "airline_monthly_append", month)


def demographics_yearly_append(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Load one year's city demographics into the stored table, which keeps its other years; return that year."""
    _start(spark)
    stored = TP.load_demographics_year(spark, read_input(spark, source, "city_demo"), job_dir(spark, "demographics_yearly_append", source), year)
    return stored.where(F.col("year") == year)


def temperature_monthly_append(spark: SparkSession, source: str, year=None, month=None) -> DataFrame:
    """Load one month of temperature_us after the other months; return that
    month's stored rows. Without parameters, the latest month present."""
    _start(spark)
    temps = read_input(spark, source, "city_temps")
    periods = [
        (r[0], r[1])
        for r in T.temperature_rows(temps).where(F.col("year").isNotNull()).select("year", "month").distinct().collect()
    ]
    if year is None or month is None:
        year, month = max(periods)
    dest = job_dir(spark, "temperature_monthly_append", source)
    TP.load_temperature_months(spark, temps, dest, [p for p in periods if p != (year, month)])
    stored = TP.load_temperature_months(spark, temps, dest, [(year, month)])
    return stored.where((F.col("year") == int(year)) & (F.col("month") == int(month)))


# ---------------------------------------------------------------- listening lookups


def _records(spark, source, keep_position=True):
    return EC.event_csv_extract(read_input(spark, source, "event_csv"), keep_position=keep_position)


def event_csv_extract(spark: SparkSession, source: str) -> DataFrame:
    """Every event record that names an artist, as eleven text columns,
    written as fully quoted CSV and returned."""
    _start(spark)
    dest = job_dir(spark, "event_csv_extract", source)
    extract = freeze(_records(spark, source, keep_position=False))
    write_csv_quoted(extract, f"{dest}/event_datafile")
    return extract


def _lookup_table(spark: SparkSession, source: str, name: str, job: str) -> DataFrame:
    """Load one lookup table and return it as stored, grouped by its lookup key."""
    root = job_dir(spark, job, source)
    database = _database(job, root)
    LK.load_tables(spark, _records(spark, source), database, root, reset=True, names=[name])
    return spark.table(f"{database}.{name}")


def lookup_tables_load(spark: SparkSession, source: str) -> DataFrame:
    """Create and load the three lookup tables; rows held by each afterwards."""
    _start(spark)
    root = job_dir(spark, "lookup_tables_load", source)
    return LK.load_tables(spark, _records(spark, source), _database("listening", root), root)


def plays_by_session(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _lookup_table(spark, source, "plays_by_session", "plays_by_session")


def plays_by_user_session(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _lookup_table(spark, source, "plays_by_user_session", "plays_by_user_session").select(*LK.PLAYS_BY_USER_SESSION.columns)


def users_by_song(spark: SparkSession, source: str) -> DataFrame:
    _start(spark)
    return _lookup_table(spark, source, "users_by_song", "users_by_song")


def _busiest(df: DataFrame, keys: list[str]):
    return df.groupBy(*keys).count().orderBy(F.desc("count"), *keys).first()


def song_at_position(spark: SparkSession, source: str, session_id=None, item=None) -> DataFrame:
    """The song at one position of one session. Without parameters: the
    session with most plays (lowest id on a tie) at its first position."""
    _start(spark)
    table = _lookup_table(spark, source, "plays_by_session", "song_at_position")
    if session_id is None or item is None:
        session_id = _busiest(table, ["session_id"])[0]
        item = table.where(F.col("session_id") == session_id).agg(F.min("item_in_session")).first()[0]
    return LK.song_at_position(table, session_id, item)


def session_playlist(spark: SparkSession, source: str, user_id=None, session_id=None) -> DataFrame:
    """One user's plays in one session in order. Without parameters: the
    (user, session) with most plays, lowest ids on a tie."""
    _start(spark)
    table = _lookup_table(spark, source, "plays_by_user_session", "session_playlist")
    if user_id is None or session_id is None:
        row = _busiest(table, ["user_id", "session_id"])
        user_id, session_id = row[0], row[1]
    return LK.session_playlist(table, user_id, session_id)


def listeners_of_song(spark: SparkSession, source: str, title=None) -> DataFrame:
    """Users who played a title. Without a title: the title with most
    listeners (first in order on a tie)."""
    _start(spark)
    table = _lookup_table(spark, source, "users_by_song", "listeners_of_song")
    if title is None:
        title = _busiest(table, ["song_title"])[0]
    return LK.listeners_of_song(table, title)


# ---------------------------------------------------------------- incremental loads


def _delivered(spark, source) -> DataFrame:
    return INC.distinct_events(L.stage_listen_events(read_input(spark, source, "log_drops")))


def songplays_append_ids(spark: SparkSession, source: str) -> DataFrame:
    """Build the keyed star, then append newly delivered plays to its fact
    with ids continuing after the stored maximum; return the appended rows."""
    _start(spark)
    dest = job_dir(spark, "songplays_append_ids", source)
    star = MP.run_keyed(
        spark, read_input(spark, source, "song_files"), _log(spark, source), dest, _database("music_append", dest)
    )
    staged_songs = read_table(spark, f"{dest}/staging_songs", MP.STAGED_SONGS)
    before = INC.stored_max_id(star["songplays"])
    INC.append_songplays(f"{dest}/songplays", _delivered(spark, source), staged_songs)
    stored = spark.read.schema(M.SONGPLAYS.struct).parquet(f"{dest}/songplays")
    return stored.where(F.col("songplay_id") > F.lit(before if before is not None else 0))


def users_level_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Build the keyed user dimension, merge newly delivered plays into it and
    return the whole table as stored."""
    _start(spark)
    path = f"{job_dir(spark, 'users_level_upsert', source)}/users"
    write_overwrite(M.users_keyed(_log(spark, source)).select(*M.USERS.columns), path)
    merged = freeze(INC.upsert_users(read_table(spark, path, M.USERS), _delivered(spark, source)))
    write_overwrite(merged.select(*M.USERS.columns), path)
    return read_table(spark, path, M.USERS)


def replay_check(spark: SparkSession, source: str) -> DataFrame:
    """Which loads are safe to replay: each batch loaded twice versus once."""
    _start(spark)
    dest = job_dir(spark, "replay_check", source)
    star = MP.run_keyed(
        spark, read_input(spark, source, "song_files"), _log(spark, source), dest, _database("music_replay", dest)
    )
    staged_songs = read_table(spark, f"{dest}/staging_songs", MP.STAGED_SONGS)
    return INC.replay_report(
        star["users"], star["songplays"], _delivered(spark, source), staged_songs, _records(spark, source)
    )

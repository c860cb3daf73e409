"""Dimensions, code searches and reports on cities, with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from starline.plans import music as M
from starline.plans import travel as T

SONGS = [
    # path, line, song_id, title, artist_id, artist_name, artist_location, latitude, longitude, duration, year
    ("b.json", 0, "S1", "Later", "A1", "Ann", "Rome", 1.0, 2.0, 10.0, 2000),
    ("a.json", 1, "S1", "Second", "A1", "Ann B", "", None, None, 11.0, 0),
    ("a.json", 0, "S1", " First", "A2", "Ann", None, None, None, None, 0),
    ("c.json", 0, "S2", None, "A1", "Ann", "Rome", 1.0, 2.0, 10.0, 2000),
    ("c.json", 1, "S2", None, "A1", "Ann", "Rome", 1.0, 2.0, 10.0, 2000),
]
SCHEMA = (
    "path string, line int, song_id string, title string, artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double, duration double, year int"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def songs(spark):
    return spark.createDataFrame(SONGS, SCHEMA)


def test_the_first_record_of_an_id_wins(songs):
    assert rows(M.songs_first_per_id(songs)) == [("S1", " First", "A2", 0, None), ("S2", None, "A1", 2000, 10.0)]
    assert rows(M.artists_first_per_id(songs)) == [("A1", "Ann B", "", None, None), ("A2", "Ann", None, None, None)]


def test_distinct_records_keep_what_differs(songs):
    found = rows(M.songs_distinct(songs))
    assert found == sorted([("S1", "Later", "A1", 2000, 10.0), ("S1", "Second", "A1", 0, 11.0), ("S1", " First", "A2", 0, None), ("S2", None, "A1", 2000, 10.0)], key=str)
    assert rows(M.artists_distinct(songs)) == sorted([("A1", "Ann", "Rome", 1.0, 2.0), ("A1", "Ann B", "", None, None), ("A2", "Ann", None, None, None)], key=str)


def test_temperatures_of_one_country(spark):
    readings = [
        ("2010-02-01", 1.5, 0.1, "Rome", "United States"),
        ("2010-02-01", 1.5, 0.1, "Rome", "United States"),
        ("2010-02-30", None, None, "Rome", "United States"),
        ("2010-2-1", 3.0, None, "Rome", "United States"),
        ("2010-02-01", 1.5, 0.1, "Rome", "united states"),
        ("2010-02-01", 1.5, 0.1, "Rome", None),
    ]
    table = T.temperature_us(spark.createDataFrame(readings, "dt string, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string"))
    assert table.select("temperature_id").distinct().count() == 3
    assert rows(table.drop("temperature_id")) == sorted(
        [
            (dt.date(2010, 2, 1), 1.5, 0.1, "Rome", "United States", 2010, 2),
            (None, None, None, "Rome", "United States", None, None),
            (None, 3.0, None, "Rome", "United States", None, None),
        ],
        key=str,
    )


PORTS = [("ROM", "ROME, NY"), ("RGA", "ROME, GA"), ("OSL", "OSLO, MN"), ("SEA", "AT SEA"), ("LIM", "LIMA, OH")]
# Rome, NY: three in May and two in June; Rome, GA: two in June. Oslo ties, and one port is unknown.
ARRIVALS = [("ROM", 5.0)] * 3 + [("ROM ", 6.0)] * 2 + [("RGA", 6.0)] * 2 + [("OSL", 9.0), ("OSL", 3.0), ("SEA", 1.0), ("LIM", 2.0), ("XXX", 5.0), (None, 5.0)]


@pytest.fixture(scope="module")
def arrivals(spark):
    return spark.createDataFrame(ARRIVALS, "city_code string, month double"), spark.createDataFrame(PORTS, "code string, city string")


def test_busiest_month_and_its_temperature(spark, arrivals):
    readings = [("Rome", 6, 20.0), ("ROME", 6, 23.0), ("Rome", 6, None), ("Rome", 5, 1.0), ("Oslo", 9, 5.0), ("At Sea", 1, None)]
    temperatures = spark.createDataFrame(readings, "city string, month int, avg_temp double")
    expected = [("AT SEA", 1, 1, None), ("LIMA", 2, 1, None), ("OSLO", 3, 1, None), ("ROME", 6, 4, 21.5)]
    assert rows(T.peak_month_temperature(*arrivals, temperatures)) == expected
    assert rows(T.peak_month_temperature(*arrivals, temperatures, "ROME")) == expected[-1:]


def test_foreign_born_of_the_busiest_cities(spark, arrivals):
    states = spark.createDataFrame([("NY", "New York"), ("GA", "Georgia"), ("OH", "Ohio")], "code string, state string")
    people = [("ROME", "NEW YORK", 70), ("ROME", "NEW YORK", 90), ("ROME", "NEW YORK", None), ("ROME", "OHIO", 5), ("LIMA", "OHIO", 8), ("OSLO", "MINNESOTA", 9)]
    found = T.foreign_born_in_top_cities(*arrivals, states, spark.createDataFrame(people, "city string, state string, foreign_born bigint"), k=3)
    assert rows(found) == [(1, "ROME", "NY", 5, 90), (2, "OSLO", "MN", 2, None), (3, "ROME", "GA", 2, None)]


def test_countries_by_part_of_their_name(spark):
    countries = spark.createDataFrame([(1, "NORWAY"), (2, "Norway"), (3, "A%B"), (4, None)], "code int, country string")
    assert rows(T.country_code_search(countries, "NOR")) == [(1, "NORWAY")]
    assert rows(T.country_code_search(countries, "%")) == [(3, "A%B")]
    assert len(rows(T.country_code_search(countries, ""))) == 3


def test_only_dated_arrivals_land(spark):
    """Records need an id, a year, an arrival date and a whole month from 1 to 12; the others are set aside."""
    good = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 12.0, "arrdate": 20500.0}
    changes = [{}, {"i94mon": 1.0}, {"i94mon": 0.0}, {"i94mon": 13.0}, {"i94mon": 1.5}, {"i94mon": None}, {"cicid": float("nan")}, {"i94yr": None}, {"arrdate": float("nan")}]
    empty = dict.fromkeys(T.ARRIVALS.columns)
    arrivals = spark.createDataFrame([tuple((empty | good | change).values()) for change in changes], T.ARRIVALS.struct)
    assert rows(T.landed_rows(arrivals).select("cicid", "year", "month")) == [(1.0, 2016, 1), (1.0, 2016, 12)]
    assert T.quarantined_rows(arrivals).count() == 7

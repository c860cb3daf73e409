"""Suggestions, walks, summaries, stays and latest readings against plain Python versions, over rows made up for the tests."""

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starline.operators.asof import join_latest
from starline.operators.similarity import similar_texts
from starline.plans import daily_listeners as DL
from starline.plans import recommendations as RC
from starline.plans import travel_days as TD


def pieces(text):
    padded = f" {text} "
    return {padded[i : i + 3] for i in range(len(text))}


def alike(a, b):
    a, b = (a or "").strip(" ").lower(), (b or "").strip(" ").lower()
    return len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) if a and b else 0


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_similar_texts_are_all_found(spark, least):
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("abcé "), rng.integers(1, 9))).strip() or "x" for _ in range(150)] + ["aaaaaaaa", "aa", "a"]
    left, right = texts[:90] + [None], texts[60:] + [None] + texts[60:70]
    found = similar_texts(*(spark.createDataFrame([(t,) for t in side], "t string") for side in (left, right)), least).collect()
    expected = {(a, b): alike(a, b) for a in left for b in right if alike(a, b) >= least}
    assert {(r.left, r.right): r.likeness for r in found} == expected and len(found) == len(expected) > 20


def test_similar_texts_within_a_group(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 4)) or None, "".join(rng.choice(list("abc"), 5))) for _ in range(160)]
    left, right = rows[:80] + [(1, None)], rows[60:]
    found = similar_texts(*(spark.createDataFrame(side, "g int, t string") for side in (left, right)), 0.5, within=["g"]).collect()
    expected = {(g, a, b): alike(a, b) for g, a in left for h, b in right if g and g == h and alike(a, b) >= 0.5}
    assert {(r.g, r.left, r.right): r.likeness for r in found} == expected and len(found) == len(expected) > 20


def test_misspelt_songs_find_the_catalog(spark):
    unmatched = [("Helo Wörld", "The Bands", 3), (" hello wörld ", "the band", 2), ("Hello Wörld", "Nobody", 1), (None, "The Band", 1), ("", "The Band", 1), ("Yes", None, 1)]
    catalog = [("s1", "Hello Wörld", "The Band"), ("s2", "HELLO WÖRLD", "The Band"), ("s3", "Hello", "The Band"), ("s4", "Yes", None), ("s5", "", "The Band")]
    found = RC.match_suggestions(spark.createDataFrame(unmatched, "song string, artist string, plays bigint"), spark.createDataFrame(catalog, "song_id string, title string, name string"))
    expected = {}
    for song, artist, plays in unmatched:
        for song_id, title, name in catalog:
            if (score := min(alike(song, title), alike(artist, name))) >= 0.5:
                expected[song, artist, song_id] = (plays, title, name, score)
    assert {(r.song, r.artist, r.song_id): (r.plays, r.title, r.artist_name, r.likeness) for r in found.collect()} == expected
    assert expected[" hello wörld ", "the band", "s1"][3] == 1 and len(expected) >= 4


def test_walk_equals_a_matrix_computation(spark):
    rng = np.random.default_rng(5)
    plays = [(f"s{int(s)}", int(u)) for s, u in zip(rng.integers(0, 12, 90) ** 2 // 12, rng.integers(0, 15, 90), strict=True)]
    plays += [("s20", 99), ("s21", 99), ("s21", 98), ("s22", 98), ("s22", 97), ("s23", 97)]  # a chain apart from the rest
    songplays = spark.createDataFrame([*plays, (None, 3), (None, 99)], "song_id string, user_id bigint")
    nodes = sorted({s for s, _ in plays}) + sorted({u for _, u in plays})
    steps = np.zeros((len(nodes), len(nodes)))
    for song, user in plays:
        steps[nodes.index(user), nodes.index(song)] += 1
        steps[nodes.index(song), nodes.index(user)] += 1
    steps /= steps.sum(0)
    for start in ("s0", "s20"):
        home = np.array([float(node == start) for node in nodes])
        exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * steps, 0.15 * home)
        assert math.isclose(exact.sum(), 1)
        found = {r.song_id: r.score for r in RC.songs_near(songplays, start).collect()}
        assert set(found) == {n for n, x in zip(nodes, exact, strict=True) if isinstance(n, str) and x > 1e-15}
        assert all(abs(found[n] / exact[nodes.index(n)] - 1) < 1e-3 for n in found)
    catalog = spark.createDataFrame([(s, s.upper(), "A") for s in {s for s, _ in plays}], "song_id string, title string, name string")
    assert {r.title for r in RC.songs_to_play_next(songplays, catalog, "s20").collect()} == {"S21", "S22", "S23"}
    most = collections.Counter(s for s, _ in plays).most_common(1)[0][0]
    assert most.upper() not in {r.title for r in RC.songs_to_play_next(songplays, catalog).collect()}
    assert RC.songs_to_play_next(songplays.limit(0), catalog).count() == 0


def test_listeners_over_days(spark, scratch_dir):
    rng = np.random.default_rng(7)
    start = dt.datetime(2018, 2, 20)
    plays = [(start + dt.timedelta(days=int(d), seconds=int(s)), int(u)) for d, s, u in zip(rng.choice([0, 1, 2, 3, 9, 10, 31, 45], 30000), rng.integers(0, 86400, 30000), rng.integers(0, 9000, 30000), strict=True)]
    table = spark.createDataFrame([*plays, (None, 1)], "start_time timestamp_ntz, user_id bigint")
    for part in (table.where("start_time < '2018-03-01'"), table.where("start_time >= '2018-03-01'")):
        DL.store_days(part, f"{scratch_dir}/days")
    days = spark.read.schema("users binary, day date").parquet(f"{scratch_dir}/days")
    found = {r.day: r for r in DL.trailing_listeners(days).collect()}
    users = collections.defaultdict(set)
    for at, user in plays:
        users[at.date()].add(user)
    assert set(found) == set(users)
    for day, row in found.items():
        for length in (1, 7, 30):
            exact = len(set().union(*(u for d, u in users.items() if 0 <= (day - d).days < length)))
            assert abs(row[f"listeners_{length}"] / exact - 1) < 0.05
    first, last = dt.date(2018, 2, 21), dt.date(2018, 3, 1)
    exact = len(set().union(*(u for d, u in users.items() if first <= d <= last)))
    assert abs(DL.listeners_between(days, first, last) / exact - 1) < 0.05
    assert DL.listeners_between(days, dt.date(2020, 1, 1), dt.date(2020, 1, 2)) == 0


def test_visitors_present(spark):
    rng = np.random.default_rng(1)
    day = dt.date(2015, 12, 1)

    def some(first, last):
        return None if rng.random() < 0.15 else day + dt.timedelta(days=int(rng.integers(first, last)))

    stays = [(some(0, 500), some(0, 500)) for _ in range(400)] + [(dt.date(2016, 2, 29),) * 2, (dt.date(1990, 1, 1), dt.date(2050, 1, 1))]
    found = TD.visitors_present(spark.createDataFrame(stays, "arrive_date date, departure_date date"), 2016).collect()
    stays = [(a, b if b and b >= a else None) for a, b in stays if a]
    assert [r.day for r in found] == [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    for r in found:
        assert r.arrived == sum(a == r.day for a, _ in stays) and r.departed == sum(b == r.day for _, b in stays)
        assert r.present == sum(a <= r.day <= b for a, b in stays if b) and r.undated == sum(a <= r.day for a, b in stays if not b)
    nobody = TD.visitors_present(spark.createDataFrame([], "arrive_date date, departure_date date"), 2015).collect()
    assert len(nobody) == 365 and {tuple(r)[1:] for r in nobody} == {(0, 0, 0, 0)}


def test_latest_row_up_to_a_time(spark):
    left = spark.createDataFrame([("a", 5, "x"), ("a", 1, "y"), ("a", 3, "z"), ("b", 9, "x"), (None, 4, "n")], "k string, at int, v string")
    right = spark.createDataFrame([("a", 3, 30.0), ("a", 4, None), ("c", 1, 1.0), (None, 2, 2.0)], "k string, seen int, t double")
    found = join_latest(left, right, ["k"], "at", "seen")
    assert {(r.k, r.at, r.v): (r.seen, r.t) for r in found.collect()} == {("a", 5, "x"): (4, None), ("a", 1, "y"): (None, None), ("a", 3, "z"): (3, 30.0), ("b", 9, "x"): (None, None), (None, 4, "n"): (2, 2.0)}


def test_arrival_temperatures(spark):
    """Gaps, a tie on one date, readings after the day and of other months, and cities without any."""
    info = [("NYC ", dt.date(2016, 4, 10)), ("NYC", dt.date(2016, 4, 10)), ("NYC", dt.date(2016, 5, 1)), ("LOS", dt.date(2016, 4, 1)), ("XXX", dt.date(2016, 4, 1)), ("NYC", None)]
    ports = [("NYC", "NEW YORK, NY"), ("LOS", "LOS ANGELES, CA")]
    readings = [("New York", 2014, 4, 8.0), ("New York", 2013, 4, 7.0), ("NEW YORK", 2014, 4, 10.0), ("New York", 2015, 4, None), ("New York", 2015, 4, float("nan")), ("New York", 2016, 3, 5.0), ("New York", 2017, 5, 15.0), ("Los Angeles", 2016, 4, 20.0)]
    temperature = spark.createDataFrame([(c, dt.date(y, m, 1), t) for c, y, m, t in readings], "city string, dt date, avg_temp double")
    found = TD.arrival_temperatures(spark.createDataFrame(info, "city_code string, arrive_date date"), spark.createDataFrame(ports, "code string, city string"), temperature)
    assert {tuple(r) for r in found.collect()} == {
        ("NEW YORK", dt.date(2016, 4, 10), 2, dt.date(2014, 4, 1), 9.0),
        ("NEW YORK", dt.date(2016, 5, 1), 1, None, None),
        ("LOS ANGELES", dt.date(2016, 4, 1), 1, dt.date(2016, 4, 1), 20.0),
    }
    assert found.where(F.col("arrivals") > 0).count() == 3

"""Travel tables and reports against plain pandas computations."""

import math

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir

from starline.operators.profile import profile_approx, profile_exact
from starline.plans import travel as T
from starline.sources import labels as LB


@pytest.fixture(scope="module")
def odd(spark):
    return {t: spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("arrivals", "label_text", "city_temps", "city_demo")}


def test_immigration_info_distinct_keeps_nan_apart_from_null(spark):
    schema = "cicid double, i94yr double, i94mon double, i94port string, i94addr string, arrdate double, depdate double, i94mode double, i94visa double"
    deps = [None, None, float("nan"), float("nan"), 0.0]
    df = spark.createDataFrame([(1.0, 2016.0, 4.0, "P1", "S1", 20545.0, d, 1.0, 2.0) for d in deps], schema)
    out = T.immigration_info(df).collect()
    assert len(out) == 3
    assert {r.arrive_date.isoformat() for r in out} == {"2016-04-01"}
    deps = sorted(str(r.departure_date) for r in out)
    assert deps == ["1960-01-01", "None", "None"]
    assert len({r.immigration_id for r in out}) == 3


def test_profile_exact_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=101)
    b = np.concatenate([rng.integers(0, 5, size=40).astype(float), [np.nan, np.nan]])
    pdf = pd.DataFrame({"a": np.concatenate([a, [np.nan] * 0]), "b": np.concatenate([b, [None] * 59]).astype(float)})
    df = spark.createDataFrame(pdf)
    got = {r.column_name: r for r in profile_exact(df, ["a", "b"]).collect()}
    for col in ("a", "b"):
        v = pdf[col].dropna().to_numpy()
        r = got[col]
        assert r["count"] == len(v)
        assert math.isclose(r["mean"], v.mean(), rel_tol=1e-12)
        assert math.isclose(r["stddev"], v.std(ddof=1), rel_tol=1e-9)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert math.isclose(r[name], np.percentile(v, q * 100), rel_tol=1e-12, abs_tol=1e-12)


def test_profile_approx_rank_error_is_bounded(spark, odd):
    approx = {r.column_name: r for r in profile_approx(odd["arrivals"], T.ARRIVAL_NUMERIC).collect()}
    pdf = odd["arrivals"].select(*T.ARRIVAL_NUMERIC).toPandas()
    for col in T.ARRIVAL_NUMERIC:
        v = np.sort(pdf[col].dropna().to_numpy())
        r = approx[col]
        assert r["count"] == len(v)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            lo = np.searchsorted(v, r[name], "left")
            hi = np.searchsorted(v, r[name], "right") - 1
            target = q * len(v)
            error = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert error <= 0.01 * len(v) + 1


def test_visitors_and_top_airlines_match_pandas(spark, odd):
    arrivals = odd["arrivals"]
    pdf = arrivals.toPandas()
    info = pdf[["cicid", "i94yr", "i94mon", "i94port", "i94addr", "arrdate", "depdate", "i94mode", "i94visa"]].drop_duplicates()
    pers = pdf[["cicid", "i94cit", "i94res", "biryear", "gender", "insnum"]].drop_duplicates()
    pairs = info.merge(pers, on="cicid")
    country = pairs["i94cit"].mode().iloc[0]
    port = pairs.loc[pairs["i94cit"] == country, "i94port"].mode().iloc[0]
    want = pairs[(pairs["i94cit"] == country) & (pairs["i94port"] == port)].groupby("i94yr").size().to_dict()
    got = {r.year: r.arrivals for r in T.visitors_by_year(T.immigration_info(arrivals), T.immigration_personal(arrivals), country, port).collect()}
    assert got == want

    flights = pdf[["cicid", "airline", "admnum", "fltno", "visatype"]].drop_duplicates()
    counts = flights.dropna(subset=["airline"]).groupby("airline").size().reset_index(name="n")
    counts = counts.sort_values(["n", "airline"], ascending=[False, True]).head(3)
    got = [(r["rank"], r.airline, r.trips) for r in T.top_airlines(T.immigration_airline(arrivals), 3).collect()]
    assert got == [(i + 1, a, n) for i, (a, n) in enumerate(zip(counts["airline"], counts["n"]))]


def test_port_labels_split_at_last_comma(spark):
    df = spark.createDataFrame([("A, B, ST",), ("PLAIN #INTL",), ("X,Y",)], "label string")
    from pyspark.sql import functions as F

    got = [(r.c, r.s) for r in df.select(T.label_city(F.col("label")).alias("c"), T.label_state(F.col("label")).alias("s")).collect()]
    assert got == [("A, B", "ST"), ("PLAIN #INTL", None), ("X", "Y")]


def test_visitors_by_city_merges_ports_with_one_label(spark):
    # made-up arrivals and ports: two codes share a label, one code is unknown
    info = spark.createDataFrame([(1.0, "AAA "), (2.0, "BBB"), (3.0, "ZZZ")], "cic_id double, city_code string")
    pers = spark.createDataFrame([(1.0, 100.0), (2.0, 100.0), (3.0, 100.0)], "cic_id double, citizen_country double")
    ports = spark.createDataFrame([("AAA", "TOWN, ST"), ("BBB", "TOWN, ST")], "code string, city string")
    got = [(r.city, r.arrivals) for r in T.visitors_by_city(info, pers, ports, 100).collect()]
    assert got == [("TOWN, ST", 2)]


def test_demographics_parse_and_dedupe(spark, odd):
    d = T.demographics(odd["city_demo"])
    pdf = odd["city_demo"].toPandas()
    body = pdf[pdf.line_no != 1]["raw"].str.split(";", expand=True)
    fields = body[[0, 1, 2, 8, 3, 4, 6, 7, 10]].copy()
    fields[0] = fields[0].str.upper()
    fields[1] = fields[1].str.upper()
    assert d.count() == len(fields.drop_duplicates())
    assert d.select("demographic_id").distinct().count() == d.count()


def test_read_sas_runs_one_task_per_file(spark, scratch_dir):
    import os

    from starline.sources.sas import read_sas

    for name in ("2016-01.sas7bdat", "2016-02.sas7bdat", "2016-03.sas7bdat"):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(name)

    def fake_decoder(buffer, chunksize):
        # stands in for a SAS reader: one made-up record per file
        import pandas as pd

        month = float(buffer.read().decode()[5:7])
        yield pd.DataFrame({"cicid": [month], "i94mon": [month], "i94port": [b"P1  "], "gender": [None]})

    out = read_sas(spark, scratch_dir, T.ARRIVALS.struct, decoder=fake_decoder)
    assert out.rdd.getNumPartitions() == 3
    rows = sorted((r.cicid, r.i94mon, r.i94port, r.gender, r.i94yr) for r in out.collect())
    assert rows == [(1.0, 1.0, "P1  ", None, None), (2.0, 2.0, "P1  ", None, None), (3.0, 3.0, "P1  ", None, None)]
    assert out.schema == T.ARRIVALS.struct


def test_code_tables(spark, odd):
    labels = LB.value_labels(odd["label_text"])
    states = {r.code: r.state for r in LB.state_codes(labels).collect()}
    assert "99" in states
    ports = LB.port_codes(labels)
    assert ports.count() == ports.select("code").distinct().count()


def test_monthly_loads_replace_their_month(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    from starline.plans import travel_pipeline as TP

    arrivals = odd["arrivals"].where(F.col("i94yr") == 2016.0)
    TP.load_all_months(spark, arrivals.where("i94mon <= 3"), scratch_dir, TP.MONTHLY_INFO)
    once = TP.load_month(spark, arrivals, scratch_dir, TP.MONTHLY_INFO, 2016.0, 2.0)
    cols = [c for c in once.columns if c != "immigration_id"]

    def rows(df, cond):
        return sorted(map(str, df.where(cond).select(*cols).collect()))

    month, others = F.col("month") == 2.0, F.col("month") != 2.0
    first_month, first_others = rows(once, month), rows(once, others)
    twice = TP.load_month(spark, arrivals, scratch_dir, TP.MONTHLY_INFO, 2016.0, 2.0)
    assert rows(twice, month) == first_month and len(first_month) > 0
    assert rows(twice, others) == first_others and len(first_others) > 0
    assert twice.select("immigration_id").distinct().count() == twice.count()

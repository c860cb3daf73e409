"""Url rules and nearest neighbours against plain Python versions, over rows made up for the tests."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starline.llm import neighbours, url_filter
from starline.llm.jobs import URL_RULES

URLS = [
    "https://www.A.Example.NET/en/1?x=/fr/", "http://example.net/de/", "ftp://example.com/de/5", "http://org/fr/1", "http://b.org/fr", "http://network/x", "http://net", "http://NET/",
    "http://a.net?x/", "http://a.net#/en/", "://example.com/de/", "no scheme.net/", "", None, "http://", "http:///de/", "x://y://example.com/de/", "http://example.com./de/\nnet/", "http://é.net/ü",
]


def plain(url, rules):
    if not url or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    for rules in (URL_RULES, [], [("block", f"h{i}.net/{i % 7}/") for i in range(5000)] + [("allow", "net/")]):
        found = url_filter.judged(pages, rules).collect()
        assert {r.id: tuple(r)[1:] for r in found} == {i: plain(u, rules) for i, u in enumerate(URLS)}
    assert url_filter.judged(pages.limit(0), URL_RULES).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    """Recall against brute force, with copies, odd vectors and several slices of one cell."""
    monkeypatch.setattr(neighbours, "CELL", 200)
    monkeypatch.setattr(neighbours, "SLICE", 300)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[1000:1500] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, rows[0][1]), (5080, [float("inf")] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    exact, hits = vectors.astype(float), 0
    of = {}
    for row in sorted(found, key=lambda r: r["rank"]):
        assert abs(row.score - exact[row.query_id] @ exact[row.id]) < 1e-9
        of.setdefault(row.query_id, []).append(row.id)
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len(set(best.tolist()) & set(of[query]))
    assert set(of) == set(range(0, 3000, 20)) and all(len(v) == len({*v}) == 10 for v in of.values())
    assert hits >= 0.9 * 1500
    assert of[1000] == [7, *range(1001, 1010)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table.filter("vec_id < 5"), F.lit(True)).count() == 20


def test_hashing_finds_neighbours_far_beyond_the_sample(spark, monkeypatch):
    """Each single query finds most of its neighbours, and as many as it asks for, though few vectors fit the index."""
    monkeypatch.setattr(neighbours, "CELL", 60)
    monkeypatch.setattr(neighbours, "SAMPLE", 150)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((6000, 12)) * rng.uniform(0.3, 1, (6000, 1))
    vectors[:3000] = vectors[rng.integers(0, 30, 3000)] + 0.1 * vectors[:3000]  # half of them in clusters
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for k, least in ((10, 0.5), (700, 0.8)):
        of = {}
        for row in neighbours.nearest(table, F.col("vec_id") % 40 == 0, k=k).collect():
            of.setdefault(row.query_id, set()).add(row.id)
        assert set(of) == set(range(0, 6000, 40)) and {len(ids) for ids in of.values()} == {k}
        recall = []
        for query, ids in of.items():
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            recall.append(len(ids & set(np.argsort(-scores)[:k].tolist())) / k)
        assert np.mean(recall) >= 0.95 and min(recall) >= least, (k, np.mean(recall), min(recall))


def test_hashing_leaves_vectors_out(spark):
    """Even where vectors point anywhere, queries take fewer inner products than there are vectors."""
    vectors = np.random.default_rng(8).standard_normal((50_000, 48)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(50_000), "embedding": list(vectors)}))
    found = neighbours.nearest(table, F.col("vec_id") % 250 == 0).toPandas()
    recall = []
    for query, ids in found.groupby("query_id")["id"]:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        recall.append(len(set(ids) & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert len(recall) == 200 and np.mean(recall) >= 0.9
    assert found.drop_duplicates("query_id")["compared"].mean() < 50_000

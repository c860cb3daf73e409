"""Phrases, languages and the manifest against plain Python versions, over small texts made up for the tests."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starline.llm import language_id, merkle, phrases

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Texts of few words, so that many phrases are frequent, with stops, tabs, copies, blanks and nulls."""
    rng = np.random.default_rng(8)
    words = np.array(["New", "york", "the", "a", "Été", "x", "of", "sea", "THE", "\x01", "ß", " "])
    marks = np.array([" ", " ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ; "])
    out = []
    for size in rng.integers(0, 120, 90):
        picked = rng.choice(words, size, p=rng.dirichlet(np.full(len(words), 0.6)))
        out.append("".join(w + m for w, m in zip(picked, rng.choice(marks, size), strict=True)))
    return [*out, out[4], out[4], None, "", " \n\t", "...", "the " * 5000, "once only here"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["en", "de", None, "und"][i % 4], ["web", None, "news"][i % 3], i, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_collocations(rows, top, longest, least):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = collections.Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        held[p[i:j]] = max(held[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            score, cut = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * held[p] < 50 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("top", "longest", "least"), [(2000, 3, 10), (7, 4, 3), (50, 2, 1)])
def test_collocations(docs, texts, top, longest, least):
    rows = [(["en", "de", None, "und"][i % 4], text) for i, text in enumerate(texts)]
    expected = plain_collocations(rows, top, longest, least)
    assert len(expected) > 20
    assert sorted(map(tuple, phrases.collocations(docs, top, longest, least).collect())) == expected


def test_phrases_of_no_documents(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.filter("text is null")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 9_007_199_254_740_993
    rows = [("en", 1, "a", big), ("en", 1, "b", big + 4), ("en", 2, "a b", big - 10**10), ("en", None, None, 3 * big // 100)]
    monkeypatch.setattr(phrases, "counted", lambda *a: spark.createDataFrame([(w, x, y, z // 10) for w, x, y, z in rows], "lang string, words int, phrase string, n long"))
    found = phrases.collocations(None).first()
    a, left, right = ((big - 10**10) // 10, big // 10, (big + 4) // 10)
    assert (found.a, found.score) == (a, 1000000 * a * a // (left * right))


def test_only_candidates_are_counted(docs):
    """A shard's lowered support keeps rare phrases from being counted anywhere."""
    small = docs.select(F.lit("en").alias("lang"), F.col("text"))
    filters = [phrases._mined(small, 1, [], 4)]
    rare = small.sparkSession.createDataFrame([("en", "the once only sea")], "lang string, text string").toArrow().to_batches()[0]
    first, _ = phrases.Slice(rare).phrases(1, filters)
    assert first.tolist() == [0, 3]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, arity):
    """The root over the nodes, and for each the runs that its path goes through, with its place in them."""
    paths, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        runs = [level[i : i + arity] for i in range(0, len(level), arity)]
        for path, place in zip(paths, at, strict=True):
            path.append((runs[place // arity], place % arity))
        level, at = [sha("".join(run)) for run in runs], [place // arity for place in at]
    return level[0], paths


@pytest.mark.parametrize(("arity", "levels"), [(16, 3), (2, 1), (3, 2)])
def test_manifest(docs, arity, levels):
    """Groups of one, of some and of many stretches; a null group; ids that are null or repeated."""
    spark = docs.sparkSession
    more = [(None, "é", "en", "lone", None, None), (3, "A", None, "news", 1, ""), (3, "A", None, "news", 1, ""), (None, None, None, None, None, None)]
    more += [(i, "x", "en", f"s{i % 20}", 1, "") for i in range(40)]
    rows = [tuple(r) for r in docs.collect()] + more
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    leaves = spark.createDataFrame(rows, SCHEMA).select("doc_id", "source", "n", merkle.digest([F.col(c) for c in fields]).alias("leaf"))
    found = merkle.with_proofs(leaves, shape=merkle.Shape(arity, levels))
    assert found.columns == ["doc_id", "source", "n", "leaf", "subroot", "root", "proof"]

    groups = collections.defaultdict(list)
    for doc_id, text, lang, source, n_chars, _ in rows:
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        leaf = sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        groups[source].append((doc_id is not None, doc_id, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda x: (x[0], x[1] or 0, x[2]))
        trees[name] = plain_tree([leaf for _, _, leaf in groups[name]], arity)
    root, upper = plain_tree([trees[name][0] for name in names], arity)
    expected = collections.Counter()
    for name, above in zip(names, upper, strict=True):
        for (_, doc_id, leaf), path in zip(groups[name], trees[name][1], strict=True):
            others = "".join("".join(run[:k] + run[k + 1 :]) for run, k in path + above)
            expected[doc_id, name, leaf, trees[name][0], root, others] += 1
    checked = found.select("doc_id", "source", "leaf", "subroot", "root", merkle.siblings(F.col("proof")), merkle.folded(F.col("leaf"), F.col("proof")), merkle.folded(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert collections.Counter(tuple(r)[:6] for r in checked) == expected
    assert {r[6] for r in checked} == {root} and root not in {r[7] for r in checked}


def test_manifest_of_few_rows(docs):
    leaves = docs.select("doc_id", "source", F.lit("ab").alias("leaf"))
    assert merkle.with_proofs(leaves.limit(0)).count() == 0
    assert [(r.subroot, r.root, r.proof) for r in merkle.with_proofs(leaves.limit(1)).collect()] == [("ab", "ab", "")]


def test_languages_are_told_apart(spark):
    """Most held-out texts get their language, with fitting probabilities, though some labels are wrong."""
    rng = np.random.default_rng(3)
    letters = {"aa": "abcdeé", "bb": "abcxyz", "cc": "дежзик"}
    rows = []
    for i in range(900):
        lang = ["aa", "aa", "bb", "cc"][i % 4]
        text = " ".join("".join(rng.choice(list(letters[lang]), rng.integers(2, 7))) for _ in range(rng.integers(3, 60)))
        rows.append((i, text, None if i % 50 == 7 else "bb" if i % 40 == 3 else lang, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string").repartition(3)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs, ~held)
    assert model.languages == ["aa", "bb", "cc"] and (model.weights == 0).mean() > 0.5
    found = {r.id: r for r in language_id.predicted(docs, model).collect()}
    unseen = [(found[i], truth) for i, _, _, truth in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    right = np.mean([r.lang_pred == truth for r, truth in unseen])
    assert right > 0.97 and abs(np.mean([r.score for r, _ in unseen]) - right) < 0.1

    odd = [(1, None), (2, ""), (3, "12 .²\n"), (4, "é" * 300_000), (None, "дежз" * 20), (4, "\U0010ffff b")]
    guesses = language_id.predicted(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.id for r in guesses] == [i for i, _ in odd]
    assert [r.lang_pred for r in guesses][:5] == ["und"] * 3 + ["aa", "cc"]
    assert all(0 <= r.score <= 1 for r in guesses)
    nothing = language_id.fit(docs.limit(0), F.lit(True))
    assert {(r.lang_pred, r.score) for r in language_id.predicted(docs, nothing).collect()} == {("und", 0.0)}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "".join(np.random.default_rng(1).choice(list("abc é"), 1000))
    whole = language_id.counted(text)
    monkeypatch.setattr(language_id, "PART", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language_id.counted(text), strict=True))
    assert len(language_id.counted("")[0]) == 0

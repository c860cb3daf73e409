"""The document operators against plain Python versions, over small texts made up for the tests."""

import collections
import hashlib
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from starline.llm import bpe, classifier, jobs, line_dedup, packing, quality_rules, sharding, simhash, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng, n):
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, copied, overlapping, blank, null and very long texts."""
    rng = np.random.default_rng(5)
    passage, line = made_up(rng, 70), "A line that MANY documents have, " + made_up(rng, 3)
    out = [made_up(rng, int(n)) for n in rng.integers(1, 300, 60)]
    out += [f"{made_up(rng, 30)}\n{passage}  {made_up(rng, 20)}" for _ in range(6)]
    out += [f"{made_up(rng, 5)}\n \t{line.upper() if i % 2 else line} \n{made_up(rng, 4)}\n{line}" for i in range(5)]
    out += [out[3]] * 3 + [passage, passage + " end", "", None, " \n\t ", "\n\n", "one", "x" * 70_000, "the same words " * 2000, "a|b ### " * 60]
    out += ["Ünï <|endoftext|> it's  12 ΑΣ\u2003B", "tail\n"]
    return [(i * 7 % 1000, text) for i, text in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["en", "de", None][i % 3], "src0" if i % 2 else None, "clash") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_library_and_decodes(docs, empty, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.n_words == "clash"
    assert bpe.encode(empty, path).count() == 0


def test_long_words_equal_the_library():
    """Words without white space, up to a million letters, in seconds."""
    path = tokenizer_file("word_bpe_49k.json")
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer(path)
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefghijklmnoprstuvwé"), n)) for n in (511, 512, 513, 1025, 5000, 1_000_000)] + ["a" * 3000, "ab" * 2500, "the" * 1000]
    start = time.monotonic()
    found = own.encode(words)
    assert time.monotonic() - start < 60
    for word, ids in zip(words, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_packing_cuts_whole_documents_into_powers_of_two(docs, empty, texts, scratch_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, end_id=1, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    of = collections.defaultdict(list)
    for piece in pieces:
        assert piece.length & (piece.length - 1) == 0 and piece.length <= 64
        assert len(piece.token_ids) == 4 * piece.length
        of[piece.id].append(piece)
    for i, text in texts:
        ids = b"".join(p.token_ids for p in sorted(of[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in of[i]} == {len(ids) // 4}
    assert packing.pack(empty, path, end_id=1).count() == 0
    stored = packing.by_length(packing.pack(docs, path, end_id=1, longest=64), f"{scratch_dir}/pieces")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, pieces))
    buckets = collections.defaultdict(set)
    for row in stored.select("length", F.octet_length("token_ids").alias("bytes"), F.element_at(F.split("_metadata.file_path", "/"), -2).alias("bucket")).collect():
        assert row.bytes == 4 * row.length
        buckets[row.bucket].add(row.length)
    assert buckets == {f"length={1 << k}": {1 << k} for k in range(7)}
    assert packing.by_length(packing.pack(empty, path, end_id=1), f"{scratch_dir}/none").count() == 0
    assert packing.piece_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]


def test_passages_go_from_later_documents(docs, empty, texts):
    first, expected = {}, {}
    for i, text in sorted(texts, key=lambda x: x[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone[k : k + 50] = [True] * 50
        expected[i] = len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g]
    for chunk_bytes in (1 << 20, 2000):
        found = substring_dedup.without_repeats(docs, chunk_bytes=chunk_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found} == expected
    assert all(r.text == dict(texts)[r.doc_id] for r in found if not r.n_removed)
    assert sum(r.n_removed > 0 for r in found) > 8
    assert substring_dedup.without_repeats(empty).count() == 0


def test_passages_are_found_by_anchors_alone():
    """Also within one chunk: without hits of reference blocks, nothing is removed."""
    rng = np.random.default_rng(6)
    passage = made_up(rng, 60)
    docs = pa.table({"doc_id": [2, 1, 3], "text": [f"a {passage}", f"{passage} b c", made_up(rng, 90)]})
    steps, key = substring_dedup._Passages(50, 1, "doc_id", "text"), (pa.scalar(0),)
    hits = steps.hits(key, steps.probe(key, docs))
    for found, removed in ((hits, [60, 0, 0]), (hits.slice(0, 0), [0, 0, 0])):
        later = steps.later(key, steps.extend(key, docs, found))
        assert steps.remove(key, docs, later)["n_removed"].to_pylist() == removed


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks, radius):
    least = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if least[a] < least[b] and (marks[a] ^ marks[b]).bit_count() <= radius:
                    least[b], changed = least[a], True
    return least


def test_simhash_groups(docs, empty, texts):
    marks = {i: plain_fingerprint(text) for i, text in texts}
    found = simhash.near_duplicates(docs).collect()
    assert {r.id: r.fingerprint & (1 << 64) - 1 for r in found} == marks
    assert {r.id: r.component_id for r in found} == plain_components(marks, 2)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(plain_components(marks, 2).values())
    assert simhash.near_duplicates(empty).count() == 0


def test_close_fingerprints_reach_over_chains(spark, monkeypatch):
    """Bit-sliced distances, and links through fingerprints that lie far apart."""
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 150, np.uint64)
    for _ in range(450):
        base, bits = values[rng.integers(len(values))], rng.integers(0, 64, rng.integers(1, 5))
        values = np.append(values, base ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64)))
    for radius in (0, 1, 2, 3, 4):
        pairs = {(int(a), int(b)) for a, b in zip(*simhash.close_pairs(values, radius), strict=True)}
        assert pairs == {(a, b) for a in range(len(values)) for b in range(a + 1, len(values)) if (int(values[a]) ^ int(values[b])).bit_count() <= radius}
    monkeypatch.setattr(simhash, "BLOCK", 4)  # so that common keys spread over tiles
    marks = {i: int(v) for i, v in enumerate(values)}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in marks.items()]
    monkeypatch.setattr(simhash, "fingerprints", lambda *a: spark.createDataFrame(rows, "id long, fingerprint long"))
    assert {r.id: r.component_id for r in simhash.near_duplicates(None).collect()} == plain_components(marks, 2)


def test_shared_lines_stay_in_one_document(docs, empty, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = collections.defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for row in line_dedup.without_shared_lines(docs).collect():
        lines = (dict(texts)[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert ((row.text or "").split("\n") if kept else row.text == "") == (kept or True)
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(kept))
        dropped += row.n_dropped
    assert dropped >= 8
    assert line_dedup.without_shared_lines(empty).count() == 0


def test_null_texts_have_one_line_in_either_mode(spark, docs, texts):
    before = spark.conf.get("spark.sql.ansi.enabled")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        rows = line_dedup.without_shared_lines(docs).where("text is null").collect()
        assert {(r.n_lines, r.n_dropped) for r in rows} == {(1, 0)}
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_quality_measures_and_verdicts(docs, empty, texts):
    found = {r.id: r for r in quality_rules.judged(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.judged(empty).count() == 0


def test_windows_of_one_shortened_hash_are_no_repeats(spark, monkeypatch):
    """Positions leave only a few bits of the hashes, as in a very long text."""
    monkeypatch.setattr(quality_rules, "_position_bits", lambda words: F.lit(58))
    plain = " ".join(f"w{i}" for i in range(400))
    rows = [(1, plain, "en", "web", ""), (2, f"{plain} w7 w8 w9 w10 end w7 w8 w9", "en", "web", "")]
    assert {r.id: r.n_repeat_words for r in quality_rules.measured(spark.createDataFrame(rows, SCHEMA)).collect()} == {1: 0, 2: 11}


def test_quality_limits_follow_language_and_source(spark):
    """Long words are usual in one source and odd in the other."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(900):
        low = 9 if i % 2 else 3
        letters = ["".join(rng.choice(list("abcdefgh"), rng.integers(low, low + 4))) for _ in range(60)]
        rows.append((i, " ".join(letters), "en", f"src{i % 2}", ""))
    rows += [(1000, rows[1][1], "en", "src0", ""), (1001, rows[1][1].replace("a", "q"), "en", "src1", ""), (1002, " ### ".join(rows[2][1].split()), "en", "src0", "")]
    verdicts = {r.id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not verdicts.pop(1000) and not verdicts.pop(1002)
    assert all(verdicts.values())
    assert quality_rules.accepted(spark.createDataFrame(rows, SCHEMA)).count() == 901


def test_a_source_that_repeats_lines_has_its_own_limit(spark):
    """Forms say most lines twice or more; the same text is out elsewhere. A few documents follow their language."""
    rng = np.random.default_rng(4)

    def text(copies):
        lines = [made_up(rng, 12) for _ in range(8)]
        return "\n".join(lines + [line for line in lines for _ in range(copies)][: 8 * copies])

    rows = [(i, text(0), "en", "news", "") for i in range(300)] + [(i + 300, "\n".join([made_up(rng, 60), *["- x"] * 3]), "en", "forms", "") for i in range(300)]
    rows += [(i, "\n".join([made_up(rng, 60), *["- x"] * 3]), "en", source, "") for i, source in ((1000, "forms"), (1001, "news"), (1002, "new source"))]
    verdicts = {r.id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [verdicts.pop(i) for i in (1000, 1001, 1002)] == [True, False, True]
    assert all(verdicts.values())


def test_shards_fit_and_only_large_ones_split(docs, empty, texts):
    sizes = {i: len((text or "").encode()) for i, text in texts}
    found = sharding.assign_shards(docs, max_bytes=3000).collect()
    assert {r.id: r.n_bytes for r in found} == sizes and len(found) == len(texts)
    shards = collections.defaultdict(list)
    for row in found:
        shards[row.shard].append(row)
    for shard, rows in shards.items():
        total = sum(r.n_bytes for r in rows)
        assert {r.shard_bytes for r in rows} == {total}
        assert total <= 3000 or len({sizes[r.id] for r in rows if r.n_bytes}) == 1
        assert not any(other != shard and other.startswith(shard) for other in shards)
        if shard:  # what it was split from didn't fit
            assert sum(r.n_bytes for r in found if r.shard.startswith(shard[:-1])) > 3000
    assert sharding.assign_shards(empty).count() == 0


def test_classifier_holds_out_and_separates(spark, empty):
    rng = np.random.default_rng(2)
    rows = [(i, made_up(rng, 40) if i % 3 else f"{made_up(rng, 1)} ".join(["*** "] * 30), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, int(q)) for i, t, q in rows], "doc_id long, text string, quality int")
    model = classifier.fit(docs, docs.filter(~classifier.held_out()))
    scores = {r.id: r for r in classifier.scored(docs, model).collect()}
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert held and all((scores[i].score >= 0.5) == rows[i][2] for i in held)
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "é")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in classifier.scored(odd, model).collect())
    nothing = classifier.fit(empty, empty.selectExpr("doc_id", "0 as quality"))
    assert {r.score for r in classifier.scored(odd, nothing).collect()} == {0.5}


def test_jobs_digest_what_the_operators_return(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    library = tokenizers.Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in jobs.bpe_round_trip(spark, source).filter("doc_id % 20 = 0").collect():
        ids = np.array(library.encode(texts[row.doc_id], add_special_tokens=False).ids, "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
    for row in jobs.repeated_passages(spark, source).filter("n_removed = 0").collect():
        assert row.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(texts[row.doc_id])).encode()).hexdigest()
    assert jobs.quality_scores(spark, source).count() == len(texts)

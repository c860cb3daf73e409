"""The corpus pipeline over a few documents made up for the test, odd ones among them."""

import os

import numpy as np
import pytest
import tokenizers

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
CLASHES = ["id", "n_words", "n_lines", "n_dropped", "n_removed", "kept", "component_id", "fingerprint", "for_lang", "length", "chunk", "bucket"]


def prose(rng, words):
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(9)
    clean = {i: prose(rng, 120) for i in range(40)}
    passage, line = prose(rng, 60), "a line that several documents have"
    odd = {
        100: clean[3],  # a copy
        101: f"{clean[5]} end",  # a near copy, or a document whose words all stand elsewhere
        102: f"{prose(rng, 60)} {passage}",
        103: f"{prose(rng, 60)} {passage}",
        104: "too short",
        105: "word " * 300,  # repeats itself
        106: None,
        107: "",
        **{110 + i: f"{prose(rng, 70)}\n{line}\n{prose(rng, 10)}" for i in range(3)},
    }
    return clean, odd, passage, line


def decoded(spark, folder):
    """The text of each document that is left, from its pieces in order."""
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda p: (p.doc_id is None, p.doc_id, p.start)):
        assert piece.length * 4 == len(piece.token_ids)
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    assert all(ids[-1] == 1 for ids in found.values())
    return {i: library.decode(ids[:-1], skip_special_tokens=False) for i, ids in found.items()}


def test_clean_documents_pass_and_repeats_go(spark, scratch_dir, texts):
    clean, odd, passage, line = texts
    rows = [(i, text, "en", "web", len(text or "")) for i, text in (clean | odd).items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    left = decoded(spark, scratch_dir)
    assert {i: left.get(i) for i in clean} == clean
    assert not left.keys() & {100, 104, 105, 106, 107}
    assert left.get(101, "end").split() == ["end"]
    assert passage in left[102] and passage not in left[103]
    assert [i for i in (110, 111, 112) if line in left[i]] == [112]


def test_nulls_repeats_and_clashing_columns(spark, scratch_dir, texts):
    """Every stage keeps the columns of its input. Copies go whatever their ids are."""
    clean = texts[0]
    extra = ", ".join(f"{name} string" for name in CLASHES)
    rows = [(i, clean[i], None, None, None) for i in (1, 1, 2)] + [(None, clean[1], "en", None, 5), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*row, *["clash"] * len(CLASHES)) for row in rows], f"{COLUMNS}, {extra}")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.dtypes == docs.dtypes
        assert {tuple(r) for r in kept.select(*CLASHES).collect()} == {("clash",) * len(CLASHES)}
    # The shared line stays in the last document, and null ids come last.
    assert decoded(spark, scratch_dir) == {None: clean[1], 1: "", 2: clean[2]}


def test_rows_are_judged_one_by_one(spark, scratch_dir, texts):
    """Null and shared ids neither save a row nor take another one along."""
    clean, _, passage, line = texts
    head, tail = " ".join(clean[8].split()[:60]), " ".join(clean[9].split()[:60])
    rows = {
        "quality": [(None, "too short"), (7, "too short"), (7, clean[1]), (None, clean[2])],
        "lines": [(None, f"{clean[i]}\n{line}") for i in (1, 2)] + [(7, f"{line}\n{clean[3]}"), (7, f"{clean[4]}\n{clean[5]}")],
        "near_duplicates": [(None, clean[1]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (3, clean[3])],
        "passages": [(None, f"{head} {passage}"), (None, f"{tail} {passage}"), (7, clean[2]), (7, clean[3])],
    }
    left = {}
    for name, some in rows.items():
        docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in some], COLUMNS)
        left[name] = [(r.doc_id, r.text) for r in getattr(corpus_pipeline, name)(spark, docs, scratch_dir).collect()]
    assert sorted(left["quality"], key=str) == sorted([(7, clean[1]), (None, clean[2])], key=str)
    assert sum(line in text for _, text in left["lines"]) == 1 and len(left["lines"]) == 4
    assert (7, f"{clean[4]}\n{clean[5]}") in left["lines"]
    assert sorted(left["near_duplicates"], key=str) == sorted([(None, clean[1]), (7, clean[2]), (3, clean[3])], key=str)
    assert sum(passage in text for _, text in left["passages"]) == 1 and {(7, clean[2]), (7, clean[3])} < set(left["passages"])


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).isEmpty()

"""The operators applied to whole tables: each job takes a session and the folder of the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm import bpe, classifier, language_id, line_dedup, merkle, neighbours, packing, phrases, quality_rules, sharding, simhash, substring_dedup, url_filter
from starline.session import freeze, output_root


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    tokenizer = _tokenizer_file("word_bpe_49k.json")
    ids = bpe.encode(_table(spark, source, "documents").select("doc_id", "text"), tokenizer).select("doc_id", "token_ids")
    return bpe.decode(ids, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, source, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality measures, and whether the rules keep it."""
    found = quality_rules.judged(_table(spark, source, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def line_dedup_digests(spark: SparkSession, source: str) -> DataFrame:
    """Every document's number of lines, of lines dropped as shared, and a digest of the rest."""
    found = line_dedup.without_shared_lines(_table(spark, source, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every piece of every document as a training sequence of a power-of-two length."""
    pieces = packing.pack(_table(spark, source, "documents"), _tokenizer_file("byte_bpe_50k.json"), end_id=1)
    pieces = packing.by_length(pieces, f"{output_root(spark)}/packed_sequences/{uuid.uuid4().hex}")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", checksum, "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard of every document, none over 256 MB."""
    found = sharding.assign_shards(_table(spark, source, "documents"))
    return found.withColumnRenamed("id", "doc_id")


#: Which hosts, and paths on them, are taken or left out.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """The rule and verdict for every page's url; urls without a rule are allowed."""
    return url_filter.judged(_table(spark, source, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, source, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score by a classifier that never saw a third of the labels."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    known = _table(spark, source, "labels").select("doc_id", "quality").filter(~classifier.held_out())
    scores = classifier.scored(docs, classifier.fit(docs, known)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", classifier.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's number of words, of words removed as repeated, and a digest of the rest."""
    found = substring_dedup.without_repeats(_table(spark, source, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def collocations(spark: SparkSession, source: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that belong together most."""
    return phrases.collocations(_table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's language as a model tells it that never saw a third of the documents."""
    docs = _table(spark, source, "documents")
    model = language_id.fit(docs, ~classifier.held_out())
    found = language_id.predicted(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", classifier.held_out().alias("held_out"), "lang_pred", "score")


def document_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Every document's digest, the roots above it and its proof, checked against texts of which a fifth were altered.

    An altered text has its letters A-Z in lower case. The check fails for those that had any.
    """
    docs = _table(spark, source, "documents")

    def digest(text: Column) -> Column:
        return merkle.digest([*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text])

    text = F.col("text")
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, line_dedup.UPPER, line_dedup.LOWER))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Only digests are sorted and moved, not the texts.
    leaves = freeze(docs.select("doc_id", "source", digest(text).alias("leaf"), F.when(altered, digest(lower)).alias("altered")))
    found = merkle.with_proofs(leaves)
    found = found.withColumn("folded_root", merkle.folded(F.coalesce("altered", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

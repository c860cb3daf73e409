"""From raw documents to training sequences: rules, deduplication, packing.

Every stage takes the documents that the one before it left, reads all of them and
returns documents with the same columns; the last one returns token sequences.
Stages decide row by row, also where ids are null or repeated: an id only tells which copy stays.
``run`` writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from starline.session import output_root


ROW = "__row"


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and the name of a column that tells all rows apart and sorts them by doc_id.

    That is doc_id itself if none is null or repeated. Otherwise the documents are stored with
    a key of their own, in which null ids come last.
    """
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs, "doc_id"
    path = f"{output_root(docs.sparkSession)}/corpus_pipeline/{uuid.uuid4().hex}-keyed"
    # The second order spreads a common id over several tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.monotonically_increasing_id())
    ordered.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), ROW


def _rewritten(docs: DataFrame, operator: Callable[..., DataFrame], *counts: str) -> DataFrame:
    """``docs`` with the texts that an operator leaves, and their lengths. The
    operator's own ``counts`` are left out; columns of ``docs`` named like them stay."""
    aside = {name: f"__own_{name}" for name in counts if name in docs.columns}
    keyed, key = _keyed(docs)
    changed = operator(keyed.withColumnsRenamed(aside), id_column=key).drop(*counts).withColumnsRenamed({new: old for old, new in aside.items()})
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    keyed, key = _keyed(docs)
    return quality_rules.accepted(keyed, id_column=key).select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all of them but one."""
    return _rewritten(docs, line_dedup.without_shared_lines, "n_lines", "n_dropped")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    keyed, key = _keyed(docs)
    return simhash.without_near_duplicates(keyed, id_column=key).select(*docs.columns)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document before it in the order of ids has, too."""
    return _rewritten(docs, substring_dedup.without_repeats, "n_words", "n_removed")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths, in a bucket for each length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.by_length(packing.pack(docs, tokenizer, end_id=1), f"{output_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}-lengths")
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; their results stay below the library's output folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{output_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""A text classifier of averaged subword vectors, trained by stochastic gradient descent.

A text's features are its words, pairs of neighbouring words and runs of a few bytes, each
hashed to a row of a table of learned vectors. The rows' average goes through a softmax of
two classes. As averaging and the last layer are linear, scoring needs one number a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.llm.batches import buffer_of, slices, span_hashes, word_spans

BUCKET_BITS = 18
DIMENSIONS = 8
GRAMS = (2, 3, 4)
#: Texts of each class to learn from, and the bytes of the longest one among them.
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 1 << 15
EPOCHS = 4
RATE = 0.5


def _buckets(codes: np.ndarray, kind: int) -> np.ndarray:
    return ((codes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: their buckets in order, and the number of them before each text (and of all).

    The code of a pair of words is the difference of their hashes: a word said twice gives
    one and the same code, whichever word it is. Features never cross texts.
    """
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    yield _buckets(words, 1), bounds
    yield from _within(_buckets(words[1:] - words[:-1], 2) if len(words) else words.astype(np.int32), bounds, 2)
    code = data.astype(np.uint64)
    for n in range(2, max(GRAMS) + 1):
        code = (code[:-1] << np.uint64(8)) | data[n - 1 :] if len(data) >= n else code[:0]
        if n in GRAMS:
            yield from _within(_buckets(code, 256 + n), offsets, n)


def _within(buckets: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Drop runs of ``length`` that start in one text and end in another."""
    keep = np.ones(len(buckets), bool)
    for back in range(1, length):
        over = bounds[1:-1] - back
        keep[over[(over >= 0) & (over < len(keep))]] = False
    yield buckets[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(bounds, len(keep))]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log-odds of label 1, and the bias. Without texts, all zero."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    examples = []
    for i in range(len(texts)):
        found = np.concatenate([b for b, _ in features(*buffer_of(texts.slice(i, 1)))])
        if len(found):
            buckets, counts = np.unique(found, return_counts=True)
            examples.append((buckets, (counts / len(found)).astype(np.float32), int(labels[i])))
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            buckets, shares, label = examples[i]
            rate = RATE * (1 - done / steps)
            mean = shares @ table[buckets]
            odds = np.exp(layer @ mean + bias - (layer @ mean + bias).max())
            error = odds / odds.sum()
            error[label] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= rate * error
            # All of a text's rows get the same gradient, by their share in the average; the rate makes up for it.
            table[buckets] -= (rate * np.sqrt(len(buckets)) * shares)[:, None] * back
            done += 1
    return (table @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> tuple[np.ndarray, float]:
    """Learn from the texts of up to SAMPLE_ROWS ids of each label 0 and 1: those of least hash, the same at every run.

    The sample goes to the calling program, at most 2 * SAMPLE_ROWS * SAMPLE_BYTES bytes; longer
    texts, null ones and ids without a document teach nothing.
    """
    label, by_hash = F.col(f"`{label_column}`"), F.xxhash64("id")
    known = labels.select(F.col(f"`{id_column}`").alias("id"), label.cast("int").alias("label")).filter("id is not null")
    chosen = reduce(DataFrame.union, (known.filter(F.col("label") == value).orderBy(by_hash, "id").limit(SAMPLE_ROWS) for value in (0, 1)))
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).filter(F.octet_length("text") <= SAMPLE_BYTES)
    sample = texts.join(F.broadcast(chosen), "id").orderBy(by_hash, "text").limit(2 * SAMPLE_ROWS).select("text", "label").toArrow().combine_chunks()
    column = sample["text"].combine_chunks()
    return train(column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks), sample["label"].to_numpy())


def scored(docs: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score double) of every row: how likely label 1 is, from the whole text. Null and empty texts have the bias's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
                for buckets, bounds in features(*buffer_of(part["text"])):
                    sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                    total += sums[bounds[1:]] - sums[bounds[:-1]]
                    count += bounds[1:] - bounds[:-1]
                odds = total / np.maximum(count, 1) + bias
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["id", "score"])

    return docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(run, "id long, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """The third of the ids that is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string").cast("binary")) % 3 == 1, F.lit(False))

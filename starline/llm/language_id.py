"""The language of a text, from its runs of up to three characters.

Runs are weighted by how often a text has them and how few texts do (TF-IDF). A sparse
multinomial logistic regression learns from them by following the regularised leader with
an elastic-net penalty. Texts that it didn't learn from set the temperature that turns its
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAMS = (1, 2, 3)
BUCKET_BITS = 16
#: Characters of a long text that are counted at a time.
PART = 1 << 18
#: Texts to learn from, dealt evenly to the languages, and the bytes of the longest one among them.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 1 << 14
#: Every so many texts of the sample only set the temperature.
CALIBRATION = 5
EPOCHS = 3
#: The learning rate and its damping, and the two penalties.
ALPHA, BETA = 1.0, 1.0
L1, L2 = 0.02, 0.001


def _buckets(text: str, first: int, last: int) -> np.ndarray:
    """The hashed runs of characters that begin from ``first`` up to ``last``."""
    codes = np.frombuffer(text[first : last + GRAMS[-1] - 1].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found = []
    for length in GRAMS:
        n = min(last - first, len(codes) - length + 1)
        if n > 0:
            run = np.full(n, length, np.uint64)
            for k in range(length):
                run = (run << np.uint64(20)) ^ codes[k : n + k]
            found.append((run * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16))
    return np.concatenate(found) if found else np.empty(0, np.uint16)


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's runs fall into, and how many do."""
    text = text.lower()
    if len(text) <= PART // 4:
        ordered = np.sort(_buckets(text, 0, len(text)), kind="stable")  # a radix sort for such small numbers
        ends = np.flatnonzero(np.diff(ordered, append=ordered[-1:] + np.uint16(1)))
        return ordered[ends], np.diff(ends, prepend=-1)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for first in range(0, len(text), PART):
        counts += np.bincount(_buckets(text, first, min(first + PART, len(text))), minlength=len(counts))
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class Model:
    """Languages, the weight of each bucket's rarity and for each language, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's buckets and their values, which have length one."""
        buckets, counts = counted(text)
        values = counts * self.rarity[buckets]
        return buckets, values / max(float(np.sqrt(values @ values)), 1e-12)

    def logits(self, text: str) -> np.ndarray:
        buckets, values = self.features(text)
        return values @ self.weights[buckets] / self.temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; unknown and 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], names: list[str], rarity: np.ndarray, seed: int = 1) -> Model:
    """Learn from texts and the names of their languages."""
    languages = sorted(set(names))
    model = Model(languages, rarity, np.zeros((1 << BUCKET_BITS, len(languages)), np.float32))
    targets = [languages.index(name) for name in names]
    order = np.random.default_rng(seed).permutation(len(texts))
    learning = [i for k, i in enumerate(order) if k % CALIBRATION]
    examples = {i: model.features(texts[i]) for i in learning}
    slopes, squares = np.zeros(model.weights.shape), np.zeros(model.weights.shape)
    for _ in range(EPOCHS):
        for i in learning:
            buckets, values = examples[i]
            weights = _leader(slopes[buckets], squares[buckets])
            error = _softmax(values @ weights)
            error[targets[i]] -= 1
            slope = np.outer(values, error)
            seen = squares[buckets]
            slopes[buckets] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / ALPHA * weights
            squares[buckets] = seen + slope**2
    model.weights = _leader(slopes, squares).astype(np.float32)
    held = order[::CALIBRATION]
    if len(held):
        logits, at = np.array([model.logits(texts[i]) for i in held]), np.array([targets[i] for i in held])

        def loss(temperature: float) -> float:
            return -np.log(np.maximum(_softmax(logits / temperature)[np.arange(len(at)), at], 1e-12)).mean()

        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def _leader(slopes: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The weights that would have done best so far under the penalties; many are zero."""
    over = np.sign(slopes) * np.maximum(np.abs(slopes) - L1, 0)
    return -over / ((BETA + np.sqrt(squares)) / ALPHA + L2)


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each bucket the logarithm of how few of all texts have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, total = np.zeros(1 << BUCKET_BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                having[counted(text.as_py() or "")[0]] += 1
                total += 1
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1).astype(np.int32)), pa.array(np.append(having[some], total))], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    having = np.zeros((1 << BUCKET_BITS) + 1)  # the last one, which -1 names, is the number of texts
    having[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return (np.log((1 + having[-1]) / (1 + having[:-1])) + 1).astype(np.float32)


def fit(docs: DataFrame, is_known: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> Model:
    """Learn from the documents where ``is_known`` holds and the language isn't null.

    All their texts tell how rare a run of characters is. Up to SAMPLE_ROWS texts of SAMPLE_BYTES
    bytes at most go to the calling program to learn from, each language's by the least hash of
    their ids, the same at every run. Without any, all predictions are unknown.
    """
    columns = F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), F.col(f"`{lang_column}`").alias("lang")
    known = docs.filter(is_known & F.col(f"`{lang_column}`").isNotNull()).select(*columns)
    short = known.filter(F.octet_length("text").between(1, SAMPLE_BYTES))
    by_hash = F.xxhash64("id")
    ranked = short.select("id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(by_hash, "id")).alias("rank")).filter(F.col("rank") <= SAMPLE_ROWS)
    chosen = ranked.orderBy("rank", "lang").limit(SAMPLE_ROWS).select("id").distinct()
    sample = short.join(F.broadcast(chosen), "id").orderBy(by_hash, "lang", "text").limit(SAMPLE_ROWS).select("text", "lang").toArrow()
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist(), _rarity(known))


def predicted(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row, from its whole text. Texts that are null or have no letter are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a quarter of a megabyte for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["id", "lang_pred", "score"])

    return docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, lang_pred string, score double")

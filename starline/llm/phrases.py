"""Words that stand together more often than chance has it.

Frequent phrases are found shard by shard. A phrase that occurs min_count times in all must
reach its part of that count in one of the shards, so that each shard is mined completely
at a lowered support. Phrases that are frequent somewhere are then counted exactly everywhere.

Longer phrases are only looked for where the shorter ones in them are frequent. Each length
is one pass over the texts; what it found goes to the next pass as a bitmap of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.batches import buffer_of, mixed, slices, span_hashes, word_spans
from starline.session import freeze

#: Shards to mine. With more shards than min_count, every phrase seen once would be frequent in one.
SHARDS = 3
#: Bytes of text whose phrases a task adds up at a time.
SLICE_BYTES = 4 << 20
#: Bits by which a shard tells phrases apart while it is mined.
CODE_BITS = 40
#: The bitmap has 2 ** FILTER_BITS bits, 16 MB. If phrases share a bit or a code, more of them are counted, none is lost.
FILTER_BITS = 27
#: Characters that end a piece of text; no phrase reaches across them.
STOPS = b".,;:!?\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_plain = np.arange(256, dtype=np.uint8)
_plain[ord("A") : ord("Z") + 1] += 32
_plain[list(STOPS + b"\t")] = ord(" ")
_is_stop = np.zeros(256, bool)
_is_stop[list(STOPS)] = True


class Slice:
    """The words of some texts in order, A-Z as a-z."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = buffer_of(rows["text"])
        self.data = _plain[data]
        self.starts, self.ends, bounds = word_spans(self.data, offsets)
        self.rows = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
        self.pieces = np.searchsorted(np.flatnonzero(_is_stop[data]), self.starts) + self.rows
        self.langs = rows["lang"]
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        names = self.langs.dictionary_encode()
        seeds = np.array([xxhash.xxh3_64_intdigest(name) for name in names.dictionary.to_pylist()], np.uint64)
        self.seeds = seeds[names.indices.to_numpy()][self.rows]

    def codes(self, length: int) -> np.ndarray:
        """A hash of the language and words of every run of ``length`` words, by its first word."""
        n = max(0, len(self.hashes) - length + 1)
        code = self.seeds[:n]
        for k in range(length):
            code = code * _BASE + self.hashes[k : n + k]
        return mixed(code)

    def phrases(self, length: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The first words and codes of runs within a piece whose parts, and they themselves, pass the filters there are."""
        codes = self.codes(length)
        n = len(codes)
        good = self.pieces[:n] == self.pieces[length - 1 :][:n]
        if length > 1:
            shorter = _passes(self.codes(length - 1), filters[length - 2])
            good &= shorter[:n] & shorter[1 : n + 1]
        if len(filters) >= length:
            good &= _passes(codes, filters[length - 1])
        first = np.flatnonzero(good)
        return first, codes[first]

    def spelled(self, first: np.ndarray, length: int) -> pa.Array:
        """The words of some runs, joined by blanks."""
        inside = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        letters = np.zeros(len(self.data) + 1, np.int8)
        letters[self.starts] += 1
        letters[self.ends] -= 1
        kept = self.data[np.cumsum(letters[:-1], dtype=np.int8) > 0]
        words = pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(inside.tobytes()), pa.py_buffer(kept.tobytes()))
        return pc.binary_join_element_wise(*(words.take(pa.array(first + k)) for k in range(length)), pa.scalar(" ", pa.large_string())).cast(pa.string())


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run in here remove what they shuffled when they end, so that passes don't add up on disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _passes(codes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(codes: DataFrame) -> np.ndarray:
    """A bit for the upper bits of each mined code."""
    place = F.shiftright("code", CODE_BITS - FILTER_BITS) + 1  # these functions count from 1
    parts = codes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part, bits in zip(*(column.to_pylist() for column in parts.toArrow().columns), strict=True):
        start = (part - 1) * len(bits)
        out[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _mined(docs: DataFrame, length: int, filters: list[np.ndarray], support: int) -> np.ndarray:
    """The filter of phrases that have the support in a shard."""
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                codes = Slice(rows).phrases(length, known.value)[1] >> np.uint64(64 - CODE_BITS)
                codes, counts = np.unique(codes, return_counts=True)
                shard = np.full(len(codes), rows["shard"][0].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(codes.view(np.int64)), pa.array(counts)], ["shard", "code", "n"])

    # A shard is made of whole partitions of the table.
    dealt = docs.withColumn("shard", F.spark_partition_id() % SHARDS)
    found = dealt.mapInArrow(run, "shard int, code long, n long").groupBy("shard", "code").agg(F.sum("n").alias("n"))
    return _bitmap(found.filter(F.col("n") >= support))


def counted(docs: DataFrame, max_words: int = 3, min_count: int = 10, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, words, phrase, n): how often each phrase of up to ``max_words`` words occurs, if ``min_count`` times or more.

    Words are parted by blanks and tabs, A-Z count as a-z, and phrases never reach across a stop or
    a line's end; overlapping ones all count. A row without phrase and words has the number of all
    words of its language. Null languages count as ``und``, null texts as empty. Phrases of one
    slice of texts count as equal if 64-bit hashes of theirs are; between slices, their words decide.
    """
    docs = docs.select(F.coalesce(F.col(f"`{lang_column}`"), F.lit("und")).alias("lang"), F.col(f"`{text_column}`").alias("text"))
    filters: list[np.ndarray] = []
    with _brief_shuffles(docs.sparkSession):
        for length in range(1, max_words + 1):
            filters.append(_mined(docs, length, filters, math.ceil(min_count / SHARDS)))
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "words", "phrase", "n"]
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                part = Slice(rows)
                totals = np.bincount(part.rows, minlength=rows.num_rows)
                yield pa.RecordBatch.from_arrays([part.langs, pa.nulls(len(totals), pa.int32()), pa.nulls(len(totals), pa.string()), pa.array(totals)], names)
                for length in range(1, max_words + 1):
                    first, codes = part.phrases(length, known.value)
                    _, place, counts = np.unique(codes, return_index=True, return_counts=True)
                    first = first[place]
                    langs = part.langs.take(pa.array(part.rows[first]))
                    yield pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(first), length, np.int32)), part.spelled(first, length), pa.array(counts)], names)

    found = docs.mapInArrow(run, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return found.filter((F.col("n") >= min_count) | F.col("words").isNull())


def collocations(
    docs: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = 10, within_percent: int = 50, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together.

    A phrase that occurs a times is cut where its parts, which occur l and r times, tell least:
    its score is a * a / (l * r) in millionths, rounded down, ties to the first cut. A phrase is
    left out if a longer frequent one holds it in ``within_percent`` of its occurrences or more.
    Ties in rank go to the more frequent phrase, then in the order of bytes. ``n`` counts the
    language's words. See ``counted`` for words, nulls and what makes a phrase.
    """
    found = counted(docs, max_words, min_count, lang_column, text_column)
    with _brief_shuffles(found.sparkSession):
        counts = freeze(found)
    totals = counts.filter("words is null").select("lang", F.col("n"))
    known = counts.filter("words is not null").select("lang", "phrase", F.col("n").alias("found"))
    longer = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("list"))

    def words(start, length) -> F.Column:
        return F.array_join(F.slice("list", start, length), " ")

    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", words(F.lit(1), F.col("cut")).alias("left"), words(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("found").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("found").alias("r")), ["lang", "right"])
    exact = "cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0))) as long)"
    scored = cuts.select("lang", "phrase", "a", F.struct(F.expr(exact).alias("score"), "cut", "l", "r").alias("at"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("at").alias("at"))

    inner = longer.filter("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    holders = inner.groupBy("lang", words(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("most"))
    left = scored.join(holders, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("most") < within_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")

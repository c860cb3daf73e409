"""Passages that repeat across documents, kept only where they stand first.

Documents are cut into non-overlapping reference blocks of half a passage's length, so
that every passage holds a whole block of each document that has it. All rolling windows
of that length probe the index of blocks. Around each hit, passages are compared in full:
overlapping equal ones add up to the longest exact repeat.

Documents are dealt to chunks, and hashes to buckets. Between them travel only sorted
arrays, with every hash once a chunk however often a passage repeats.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.llm.batches import buffer_of, slices, span_hashes, window_hashes, word_spans

#: Bytes of text in a chunk. A task needs some 15 times as much; tens of terabytes call for larger chunks.
CHUNK_BYTES = 12 << 20
ANCHOR_BASE, PASSAGE_BASE = 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
#: Bits by which a bucket tells anchors apart. A false hit costs one comparison in full.
ANCHOR_BITS = 30
MULTIPLE, BLOCK = 1, 2
_LAST = np.iinfo(np.int64).max


class Chunk:
    """The words of a chunk's documents, as hashes in order."""

    def __init__(self, docs: pa.Table, id_column: str, text_column: str):
        self.batches = [part for batch in docs.combine_chunks().to_batches() for part in slices(batch, text_column)]
        self.text_column = text_column
        words, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part in self.batches:
            data, offsets = buffer_of(part[text_column])
            starts, ends, bounds = word_spans(data, offsets)
            words.append(span_hashes(data, starts, ends))
            counts.append(np.diff(bounds))
        self.words, self.counts = np.concatenate(words), np.concatenate(counts)
        self.ends = np.cumsum(self.counts)
        ids = docs[id_column].combine_chunks().cast(pa.int64()).fill_null(_LAST)
        self.ids = (ids if isinstance(ids, pa.Array) else pa.concat_arrays(ids.chunks)).to_numpy() if docs.num_rows else np.empty(0, np.int64)

    def windows(self, length: int, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every window within one document: its first word, its hash and its document's row."""
        hashes = window_hashes(self.words, length, base)
        rows = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)[: len(hashes)]
        first = np.flatnonzero(np.arange(length, len(hashes) + length) <= self.ends[rows])
        return first, hashes[first], rows[first]


def _groups(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)


def _dealt(chunk: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket, with its part of the columns as bytes; ``buckets`` are in order."""
    starts = _groups(buckets)
    ends = [*starts[1:].tolist(), len(buckets)][: len(starts)]
    cut = {name: pa.array([values[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=True)], pa.binary()) for name, values in columns.items()}
    return pa.table({"bucket": pa.array(buckets[starts], pa.int64()), "chunk": pa.array(np.full(len(starts), chunk), pa.int64()), **cut})


def _gathered(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, and each one's row."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _cover(n: int, first: np.ndarray, length: int) -> np.ndarray:
    """Which of n words lie in windows that begin at the given words."""
    steps = np.bincount(first, minlength=n + 1)[: n + 1] - np.bincount(first + length, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


class _Passages:
    """The steps on one chunk or bucket. ``buckets``: how many there are."""

    def __init__(self, length: int, buckets: int, id_column: str, text_column: str):
        self.length, self.buckets = length, buckets
        self.block = (length + 1) // 2
        self.columns = id_column, text_column

    def _anchors(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, hashes, rows = chunk.windows(self.block, ANCHOR_BASE)
        return first, (hashes % np.uint64(self.buckets << ANCHOR_BITS)).astype(np.int64), rows

    def probe(self, key: tuple, docs: pa.Table) -> pa.Table:
        """Every rolling window of a chunk once, marked if it is a reference block or stands in two documents."""
        chunk = Chunk(docs, *self.columns)
        first, codes, rows = self._anchors(chunk)
        aligned = (first - (chunk.ends - chunk.counts)[rows]) % self.block == 0
        order = np.argsort(codes)
        codes, ids, aligned = codes[order], chunk.ids[rows[order]], aligned[order]
        starts = _groups(codes)
        if not len(starts):
            return _dealt(key[0].as_py(), codes, codes=codes.astype(np.uint32))
        marks = (np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)) * MULTIPLE + np.logical_or.reduceat(aligned, starts) * BLOCK
        codes = codes[starts]
        return _dealt(key[0].as_py(), codes >> ANCHOR_BITS, codes=((codes & (1 << ANCHOR_BITS) - 1) << 2 | marks).astype(np.uint32))

    def hits(self, key: tuple, sent: pa.Table) -> pa.Table:
        """For each chunk its windows that equal a reference block of another document."""
        codes, rows = _gathered(sent["codes"], np.uint32)
        order = np.argsort(codes, kind="stable")
        plain, marks = codes[order] >> 2, codes[order] & 3
        starts = _groups(plain)
        if len(starts):
            marks = np.bitwise_or.reduceat(marks, starts)
            sizes = np.diff([*starts, len(plain)])
            good = (marks & BLOCK > 0) & ((marks & MULTIPLE > 0) | (sizes > 1))
            keep = order[np.repeat(good, sizes)]
            codes, rows = codes[keep] >> 2, rows[keep]
        return self._replies(key, sent, codes.astype(np.uint32), rows)

    def _replies(self, key: tuple, sent: pa.Table, values: np.ndarray, rows: np.ndarray) -> pa.Table:
        order = np.argsort(rows, kind="stable")
        rows, values = rows[order], values[order]
        starts = _groups(rows)
        parts = [p.tobytes() for p in np.split(values, starts[1:])] if len(starts) else []
        chunks = sent["chunk"].take(pa.array(rows[starts]))
        return pa.table({"chunk": chunks, "bucket": pa.array([key[0].as_py()] * len(parts), pa.int64()), "found": pa.array(parts, pa.binary())})

    def extend(self, key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
        """Every whole passage around a hit, once a chunk, with the least and greatest id that have it there."""
        chunk = Chunk(docs, *self.columns)
        codes, rows = _gathered(found["found"], np.uint32)
        hits = np.sort(codes.astype(np.int64) | found["bucket"].to_numpy()[rows] << ANCHOR_BITS) if len(codes) else codes.astype(np.int64)
        first, own, _ = self._anchors(chunk)
        hit = np.zeros(len(chunk.words) + self.length + 1, np.int64)
        hit[first[_member(own, hits)] + 1] = 1
        before = np.cumsum(hit)
        first, passages, rows = chunk.windows(self.length, PASSAGE_BASE)
        near = before[first + self.length - self.block + 1] > before[first]
        passages, ids = passages[near], chunk.ids[rows[near]]
        order = np.lexsort((ids, passages))
        starts = _groups(passages[order])
        last = np.append(starts[1:], len(order))[: len(starts)] - 1
        passages, tops, ids = passages[order[starts]], ids[order[last]], ids[order[starts]]
        buckets = (passages % np.uint64(self.buckets)).astype(np.int64)
        order = np.lexsort((ids, buckets))  # runs of one id take little room in a compressed shuffle
        return _dealt(key[0].as_py(), buckets[order], passages=passages[order], ids=ids[order], tops=tops[order])

    def later(self, key: tuple, sent: pa.Table) -> pa.Table:
        """For each chunk the passages that a document of it has after one of smaller id, with the least id of all."""
        passages, rows = _gathered(sent["passages"], np.uint64)
        ids, _ = _gathered(sent["ids"], np.int64)
        tops, _ = _gathered(sent["tops"], np.int64)
        order = np.argsort(passages)
        starts = _groups(passages[order])
        least = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff([*starts, len(order)])) if len(starts) else ids
        behind = tops[order] > least
        order = order[behind]
        return self._replies(key, sent, np.column_stack([passages[order], least[behind].view(np.uint64)]), rows[order])

    def remove(self, key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
        """The documents without the words of repeated passages."""
        chunk = Chunk(docs, *self.columns)
        repeated, least = _gathered(found["found"], np.uint64)[0].reshape(-1, 2).T
        order = np.argsort(repeated)
        repeated, least = repeated[order], least[order].view(np.int64)
        first, passages, rows = chunk.windows(self.length, PASSAGE_BASE)
        gone = np.flatnonzero(_member(passages, repeated))
        gone = gone[chunk.ids[rows[gone]] > least[np.searchsorted(repeated, passages[gone])]]
        removed = _cover(len(chunk.words), first[gone], self.length)
        out, word, row = [], 0, 0
        for part in chunk.batches:
            counts = chunk.counts[row : row + part.num_rows]
            here = removed[word : word + int(counts.sum())]
            sums = np.concatenate([[0], np.cumsum(here)])
            bounds = np.concatenate([[0], np.cumsum(counts)])
            lost = sums[bounds[1:]] - sums[bounds[:-1]]
            columns = {name: part[name] for name in part.schema.names if name != "__chunk"}
            if lost.any():
                columns[chunk.text_column] = _without(part[chunk.text_column], here)
            out.append(pa.table({**columns, "n_words": counts, "n_removed": lost}))
            word, row = word + len(here), row + part.num_rows
        return pa.concat_tables(out)


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _without(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    """Texts without some of their words; each goes with the white space up to the next one."""
    data, offsets = buffer_of(texts)
    starts, ends, bounds = word_spans(data, offsets)
    until = np.append(starts[1:], len(data))
    last = bounds[1:][np.diff(bounds) > 0] - 1
    until[last] = ends[last]
    steps = np.zeros(len(data) + 1, np.int8)
    np.add.at(steps, starts[removed], 1)
    np.subtract.at(steps, until[removed], 1)
    keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    made = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes()))
    return made.cast(pa.string())


def without_repeats(docs: DataFrame, passage_words: int = 50, id_column: str = "doc_id", text_column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Documents without repeated passages, with the number of words they had and lost (n_words, n_removed).

    A word goes if it lies in a run of ``passage_words`` words that also stands in a document of
    smaller id. All runs are judged as they were before any went. Words are parted by ASCII white
    space; a text keeps that around its other words. Passages count as equal if 64-bit hashes of
    theirs are. A null id counts as greater than all others; rows that share an id don't make each
    other lose words. Null and empty texts pass as they are, and so do other columns, but for those
    named n_words and n_removed, which are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    ident, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, math.ceil(size / chunk_bytes))
    steps = _Passages(passage_words, chunks, id_column, text_column)
    dealt = docs.withColumn("__chunk", F.pmod(F.xxhash64(ident, text), F.lit(chunks)))
    by_chunk = dealt.groupBy("__chunk")
    probes = by_chunk.applyInArrow(lambda key, t: steps.probe(key, t), "bucket long, chunk long, codes binary")
    hits = probes.groupBy("bucket").applyInArrow(lambda key, t: steps.hits(key, t), "chunk long, bucket long, found binary")
    passages = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(lambda key, a, b: steps.extend(key, a, b), "bucket long, chunk long, passages binary, ids binary, tops binary")
    later = passages.groupBy("bucket").applyInArrow(lambda key, t: steps.later(key, t), "chunk long, bucket long, found binary")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(lambda key, a, b: steps.remove(key, a, b), schema)

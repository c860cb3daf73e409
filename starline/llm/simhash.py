"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are one node. Two fingerprints that differ in at most r of
64 bits agree in at least two of r + 2 stretches of bits, so only those that
share two stretches are compared. The comparison is bit-sliced: plane k holds
bit k of all fingerprints of a block, 64 to a machine word, and the distances of
all pairs are counted at once by carry-save addition of the planes' differences.
A fingerprint all of whose distances exceed the radius leaves the block's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.llm.batches import slices
from starline.llm.components import connected_components
from starline.session import freeze

SEED = 42
#: Shingles whose bits are counted at once, and fingerprints compared in one block.
COUNTED = 1 << 15
BLOCK = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if more than half of the shingles' XXH64 hashes have it set.

    Repeated shingles count each time; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        counts += np.unpackbits(hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint long) of every row; A-Z count as a-z, and null or blank texts have fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = np.array([fingerprint(t or b"", shingle_words) for t in part["text"].cast(pa.binary()).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(made.view(np.int64))], ["id", "fingerprint"])

    chosen = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return chosen.mapInArrow(run, "id long, fingerprint long")


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all values that differ in at most ``radius`` bits."""
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    words = -(-n // 64)
    padded = np.zeros((64, words * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    later = np.arange(words * 64) > np.arange(n)[:, None]
    later[:, n:] = False
    far = ~np.packbits(later, axis=1, bitorder="little").view("<u8")  # pairs that are out, at first all with i >= j
    rows = np.arange(n)
    counters = [np.zeros_like(far) for _ in range((radius + 1).bit_length())]
    own = (0 - bits.astype(np.uint64)).T  # all ones where the row's own bit is set
    for k in range(64):
        carry = planes[k] ^ own[k, rows, None]
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        far |= carry
        if k % 8 == 7:
            far |= _above(counters, radius)
            alive = (far != np.uint64(0xFFFFFFFFFFFFFFFF)).any(1)
            if not alive.all():
                rows, far, counters = rows[alive], far[alive], [c[alive] for c in counters]
            if not len(rows):
                break
    near = np.unpackbits((~far).view(np.uint8).reshape(len(rows), words * 8), axis=1, bitorder="little")
    i, j = np.nonzero(near)
    return rows[i], j


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the number whose bits are the counters, lowest first, is over the radius."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for level in reversed(range(len(counters))):
        if radius >> level & 1:
            equal = equal & counters[level]
        else:
            above |= equal & counters[level]
            equal = equal & ~counters[level]
    return above


def _hung(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n places the least one that pairs lead to: at most n links in place of all pairs."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
        if (least == before).all():
            return least


def _linked(radius: int):
    """Read rows sorted by ``cell`` and give the links within each cell, in blocks of whole cells."""

    def links(values: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        least = _hung(len(values), *close_pairs(values.view(np.uint64), radius))
        off = np.flatnonzero(least != np.arange(len(values)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[off]), pa.array(nodes[least[off]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            cells, values, nodes = held = [np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("cell", "fingerprint", "node"), strict=True)]
            ends = np.flatnonzero(cells[1:] != cells[:-1]) + 1  # the last cell may go on
            start = 0
            while len(ends) and start < ends[-1]:
                stop = int(max(ends[ends <= start + BLOCK].max(initial=0), ends[ends > start][0]))
                yield links(values[start:stop], nodes[start:stop])
                start = stop
            held = [h[start:] for h in held]
        if len(held[0]) > 1:
            yield links(*held[1:])

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """(id, fingerprint long, component_id) of every row of ``docs``.

    Fingerprints link at ``max_distance`` or fewer differing bits; the component is the
    least id that links reach, also over other documents. Texts without words share the
    fingerprint zero, which links like any other. Rows with a null id get a fingerprint
    and a component, and don't name one unless nobody else can: it is then null.
    """
    marks = freeze(fingerprints(docs, id_column, text_column, shingle_words))
    nodes = marks.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    # max_distance changed bits spoil as many of the stretches at most, and two more remain.
    stretches = max_distance + 2
    cuts = [64 * i // stretches for i in range(stretches + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in pair) for pair in combinations(range(stretches), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    keyed = nodes.select("fingerprint", "node", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").count().filter("count > 1")
    # A key with many fingerprints is dealt to tiles; each pair of tiles meets in one cell.
    tiles = F.ceil(F.col("count") / F.lit(4 * BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    meeting = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("key", F.least(t, own), F.greatest(t, own)))
    cells = keyed.join(sizes, "key").withColumn("tiles", tiles).select(F.explode(meeting).alias("cell"), "fingerprint", "node")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_linked(max_distance), "a long, b long")
    found = connected_components(links)
    labels = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(labels, "fingerprint", "left").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without those that link to one of smaller id, in their own columns.

    Rows with a null id stay, and so do rows that share the id that stays.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, max_distance)
    dropped = found.filter("component_id < id").select(F.col("id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

"""Arrow batches of texts: bounded slices, and hashes of all words at once.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those bytes inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
BLANKS = b" \t\n\x0b\x0c\r"

_is_blank = np.zeros(256, bool)
_is_blank[list(BLANKS)] = True
_random = np.random.Generator(np.random.PCG64(20240229))
_byte_values = _random.integers(0, 1 << 64, 256, np.uint64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``limit`` bytes of texts, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and where each begins (one more entry: the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text (one more entry: of all)."""
    inside = ~_is_blank[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_BASE = 0x9E3779B97F4A7C15
_steps: dict[str, np.ndarray] = {}


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, by prefix sums of a polynomial; equal bytes give equal hashes.

    Spans come in order of their starts. Those longer than a slice are hashed one at a time.
    """
    if not _steps:
        _steps.update(up=powers(_BYTE_BASE, SLICE_BYTES), down=powers(_inverse(_BYTE_BASE), SLICE_BYTES))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = int(np.searchsorted(ends, origin + SLICE_BYTES, "right"))
        if j <= i:
            out[i] = xxhash.xxh3_64_intdigest(data[origin : ends[i]].tobytes())
            i += 1
            continue
        sums = np.zeros(ends[j - 1] - origin + 1, np.uint64)
        np.cumsum(_byte_values[data[origin : ends[j - 1]]] * _steps["up"][: len(sums) - 1], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - origin] - sums[starts[i:j] - origin]) * _steps["down"][starts[i:j] - origin]
        i = j
    return mixed(out)


def window_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` successive values, by the run's first value."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base, len(words)), out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * powers(_inverse(base), n))

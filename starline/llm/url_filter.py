"""Allow and block rules for urls, looked up in a memory-mapped array of sorted digests.

A rule is a host and the start of a path. The file holds the rules' 64-bit xxhash keys
in order, so that a batch of urls is probed by one vectorised binary search, and
the rules' full text, which confirms each hit.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z as a-z, and path of a url; both empty for null and for texts without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_extract(url, r"(?s)://(.*)", 1), "#", 1)), F.lit(""))
    rest = F.substring_index(rest, "?", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substr(rest, F.length(host) + 1)


class RuleArray:
    """The rules of a file made by ``write``, opened without reading it whole."""

    def __init__(self, path: str):
        count, path_lengths = np.fromfile(path, np.int64, 2).tolist()
        at = 16
        self.path_lengths = np.fromfile(path, np.int64, path_lengths, offset=at).tolist()
        at += 8 * path_lengths

        def mapped(kind: type, n: int, at: int) -> np.ndarray:
            return np.memmap(path, kind, "r", at, (n,)) if n else np.empty(0, kind)

        self.keys = mapped(np.uint64, count, at)
        self.ends = mapped(np.int64, count + 1, at + 8 * count)
        self.text = mapped(np.uint8, int(self.ends[-1]), at + 16 * count + 8)

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        """Write (verdict, host/path) rules; the later of two for one host and path holds."""
        texts = {rule.encode(): f"{verdict} {rule}".encode() for verdict, rule in rules}
        ordered = sorted((xxhash.xxh64_intdigest(rule), text) for rule, text in texts.items())
        lengths = sorted({len(rule) - rule.index(b"/") for rule in texts})
        with open(path, "wb") as file:
            file.write(np.array([len(ordered), len(lengths), *lengths], np.int64).tobytes())
            file.write(np.array([key for key, _ in ordered], np.uint64).tobytes())
            file.write(np.cumsum([0, *(len(text) for _, text in ordered)], dtype=np.int64).tobytes())
            file.write(b"".join(text for _, text in ordered))

    def longest(self, urls: list[tuple[bytes, bytes]]) -> list[tuple[str, str] | None]:
        """The (verdict, rule) of the longest rule that fits each host and path; of two equally long, the longer host."""
        probes, owners = [], []
        for owner, (host, path) in enumerate(urls):
            while host:
                for n in self.path_lengths:
                    if n <= len(path):
                        probes.append(host + path[:n])
                        owners.append(owner)
                host = host.partition(b".")[2]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        at = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys) if len(self.keys) else []
        best: list[tuple[str, str] | None] = [None] * len(urls)
        for hit in hits:
            place = int(at[hit])
            while place < len(self.keys) and self.keys[place] == keys[hit]:  # rules may share a digest
                verdict, _, rule = self.text[self.ends[place] : self.ends[place + 1]].tobytes().partition(b" ")
                held = best[owners[hit]]
                if rule == probes[hit] and (held is None or len(rule) > len(held[1].encode())):
                    best[owners[hit]] = verdict.decode(), rule.decode()
                place += 1
        return best


@cache
def _opened(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Give every executor a file of (``allow`` or ``block``, ``host/path``) rules; returns its name.

    The rules pass through the memory of the calling program: some 100 bytes each.
    """
    rules = [(verdict, rule if "/" in rule else f"{rule}/") for verdict, rule in rules]
    name = f"url-rules-{xxhash.xxh3_128_hexdigest(repr(rules))}.bin"
    folder = os.path.join(SparkFiles.getRootDirectory(), "made")
    os.makedirs(folder, exist_ok=True)
    if not os.path.exists(path := os.path.join(folder, name)):
        RuleArray.write(rules, path)
        spark.sparkContext.addFile(path)
    return name


def judged(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id", url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of every row.

    A rule fits its host and all hosts below it, if the url's path starts with the rule's. The
    longest one decides; without any, ``rule`` is null and the verdict is ``otherwise``.
    Null and odd urls have an empty host, which no rule fits.
    """
    name = share_rules(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = _opened(name)
        for batch in batches:
            found = array.longest([*zip(*(batch[c].cast(pa.binary()).to_pylist() for c in ("host", "path")), strict=True)])
            rule = pa.array([f[1] if f else None for f in found], pa.string())
            verdict = pa.array([f[0] if f else otherwise for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["id", "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col(f"`{url_column}`"))
    return pages.select(F.col(f"`{id_column}`").cast("long").alias("id"), host.alias("host"), path.alias("path")).mapInArrow(run, "id long, host string, path string, rule string, verdict string")

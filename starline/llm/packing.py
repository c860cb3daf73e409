"""Training sequences without padding: documents cut into pieces of power-of-two lengths.

A document of n tokens gives n // longest pieces of the longest length, then one for each
binary digit of the rest. A sequence is one piece, so none crosses documents, and
batches are drawn from pieces of one length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.llm.batches import slices
from starline.llm.bpe import WHITE, byte_symbols

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task keeps.
CACHED_WORDS = 400_000


class _WordIds(dict):
    """The ids of words as bytes, made when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids


class ByteTokenizer:
    """Token ids of whole texts by a byte-level BPE file, word by word, with the words met so far."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.known = _WordIds(tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary)
        self.library = tokenizers.Tokenizer.from_file(path)
        self.special = re.compile("|".join(map(re.escape, special))).search if special else lambda text: None
        # A blank before a word belongs to it; no token holds white space after another character.
        self.words = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+").findall

    def encode(self, text: str) -> bytes:
        """The ids of a text, four little-endian bytes each; special tokens written out get their own."""
        if self.special(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.words(text)))


@cache
def _tokenizer(name: str) -> ByteTokenizer:
    return ByteTokenizer(SparkFiles.get(name))


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, largest first, that add up to n."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, start, length, token_ids, doc_tokens, sequence_id): one row for each piece, which is a sequence.

    Each document ends with ``end_id``; a null or empty text is that token alone. ``start`` counts
    the document's tokens before the piece and ``doc_tokens`` all of them. ``token_ids`` has four
    little-endian bytes an id. ``longest`` must be a power of two. Sequence ids are unique, not
    gapless. Rows that share an id are packed one by one.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(name).encode
        for batch in batches:
            for part in slices(batch, "text"):
                rows, starts, lengths, pieces, totals = [], [], [], [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = encode(text or "") + end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        pieces.append(ids[4 * start : 4 * (start + length)])
                        totals.append(len(ids) // 4)
                        start += length
                columns = [part["id"].take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "token_ids", "doc_tokens"])

    chosen = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    packed = chosen.mapInArrow(run, "id long, start long, length long, token_ids binary, doc_tokens long")
    return packed.withColumn("sequence_id", F.monotonically_increasing_id())


def by_length(pieces: DataFrame, path: str) -> DataFrame:
    """Store pieces in one bucket for each length, a folder below ``path``, and return them as stored.

    Batches of equal lengths are read from one bucket; a large one has several files.
    """
    # Half of each id's bytes are zero in most vocabularies, of which this codec makes the most.
    pieces.hint("rebalance", "length").write.option("compression", "zstd").partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(*pieces.columns)

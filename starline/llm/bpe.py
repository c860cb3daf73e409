"""Byte-pair encoding of whole texts, and decoding, with a tokenizer file.

A word's merges run over a segment tree. Its leaves hold, for each token, the
rank of the pair that it forms with the next one; every inner node holds the
least of its two children. The root is therefore the leftmost pair of lowest
rank. Merging it changes three leaves, and each change climbs to the root in
logarithmic steps. The trees of many words are the rows of one array, so that
one numpy operation takes a step in all of them.

Handles files with the normalizers NFC, white space and lower case, a removing
or isolating split by a pattern, byte-level symbols and an end-of-word suffix.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import normalizers, pre_tokenizers

from starline.llm.batches import slices

#: White space as Unicode defines it; Python's own class has four control characters more.
WHITE = "\t-\r \x85\xa0  -     　"
_NONE = np.iinfo(np.int64).max
#: Words whose encodings a task keeps, and array cells in one batch of trees.
CACHED_WORDS = 500_000
TREE_CELLS = 1 << 20
#: Words from this length on are merged one by one, as few trees make a poor batch.
LONG_WORD = 1 << 10


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerger:
    """Encodes words by merging pairs of tokens in the order of their ranks."""

    def __init__(self, pairs: Iterable[tuple[int, int]], merged: Iterable[int]):
        codes = np.array([(a << 32) | b for a, b in pairs], np.int64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.merged = np.array(list(merged), np.int64)
        self.rank_of = dict(zip(codes.tolist(), range(len(codes)), strict=True))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; the largest number if it never merges or a side is missing (-1)."""
        code = (left << 32) | right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.order[at], _NONE)

    def encode(self, words: list[bytes], symbols: np.ndarray, finals: np.ndarray) -> list[bytes]:
        """The ids of each word, four little-endian bytes each.

        ``symbols`` has the id of each byte, ``finals`` that of each byte at a word's end.
        """
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, TREE_CELLS // width)
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                tokens = np.full((len(part), width), -1, np.int64)
                places = part.tolist()
                tokens[np.arange(width) < sizes[part, None]] = symbols[np.frombuffer(b"".join([words[i] for i in places]), np.uint8)]
                ends = np.fromiter((words[i][-1] for i in places), np.int64, len(places))
                tokens[np.arange(len(part)), sizes[part] - 1] = finals[ends]
                merged = self._merge(tokens) if width < LONG_WORD else np.array([self._merge_long(word) for word in tokens])
                kept = merged >= 0
                ids = merged[kept].astype("<u4").tobytes()
                start = 0
                for i, end in zip(places, (4 * np.cumsum(kept.sum(1))).tolist(), strict=True):
                    out[i] = ids[start:end]
                    start = end
        return out

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """What ``_merge`` makes of one row, by a tree of plain numbers whose updates end where nothing changes."""
        width = len(word)
        shift, mask = width.bit_length() - 1, width - 1
        ranks = self._ranks(word[:-1], word[1:])
        leaves = np.append(np.where(ranks == _NONE, _NONE, ranks * width + np.arange(width - 1)), _NONE)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [int(_NONE), *np.concatenate(levels[::-1]).tolist()]
        tokens, merged, rank_of, none = word.tolist(), self.merged.tolist(), self.rank_of.get, int(_NONE)
        after, before = list(range(1, width + 1)), list(range(-1, width - 1))

        def put(leaf: int, value: int) -> None:
            node = leaf + width
            tree[node] = value
            while node > 1:
                lower = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == lower:
                    return
                tree[node] = lower

        while tree[1] != none:
            left = tree[1] & mask
            right = after[left]
            tokens[left] = merged[tree[1] >> shift]
            tokens[right] = -1
            beyond = after[left] = after[right]
            if beyond < width:
                before[beyond] = left
            put(right, none)
            for leaf, follower in ((left, beyond), (before[left], left)):
                if leaf >= 0:
                    rank = rank_of(tokens[leaf] << 32 | tokens[follower]) if follower < width and tokens[follower] >= 0 else None
                    put(leaf, none if rank is None else rank << shift | leaf)
        return tokens

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        n, width = tokens.shape
        place = np.arange(width)
        after = np.tile(place + 1, (n, 1))
        before = np.tile(place - 1, (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:-1] = np.where(ranks == _NONE, _NONE, ranks * width + place[:-1])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def climb(rows: np.ndarray, node: np.ndarray) -> None:
            """Renew the nodes above changed leaves; a row of the tree is a stretch of its flat form."""
            cells, base = tree.reshape(-1), rows * (2 * width)
            for _ in range(int(width).bit_length() - 1):
                at = base + node
                lower = np.minimum(cells[at], cells[at ^ 1])
                node = node >> 1
                cells[base + node] = lower

        def put(rows: np.ndarray, leaf: np.ndarray) -> None:
            """Set the leaf from its token and the next one, and renew the nodes above it."""
            follower = after[rows, leaf]
            right = np.where(follower < width, tokens[rows, np.minimum(follower, width - 1)], -1)
            rank = self._ranks(tokens[rows, leaf], right)
            node = leaf + width
            tree[rows, node] = np.where(rank == _NONE, _NONE, rank * width + leaf)
            climb(rows, node)

        while len(rows := np.flatnonzero(tree[:, 1] != _NONE)):
            best = tree[rows, 1]
            left = best & (width - 1)
            right = after[rows, left]
            tokens[rows, left] = self.merged[best >> int(width).bit_length() - 1]
            tokens[rows, right] = -1
            beyond = after[rows, right]
            after[rows, left] = beyond
            has = beyond < width
            before[rows[has], beyond[has]] = left[has]
            tree[rows, width + right] = _NONE
            climb(rows, width + right)
            put(rows, left)
            prior = before[rows, left]
            if (has := prior >= 0).any():
                put(rows[has], prior[has])
        return tokens


def _library_steps(spec: dict, split: dict) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
    """The file's normalizer and splitting step as objects of the tokenizers library."""
    step = pre_tokenizers.Split(tokenizers.Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
    return tokenizers.Tokenizer.from_str(json.dumps(spec)).normalizer or normalizers.Sequence([]), step


class Tokenizer:
    """What a tokenizer file says, with the encodings of the words met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary = dict(model["vocab"])
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merger = PairMerger(((vocabulary[a], vocabulary[b]) for a, b in pairs), (vocabulary[a + b] for a, b in pairs))
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols])
        self.final = np.array([vocabulary[s + suffix] for s in symbols])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for string, i in [*vocabulary.items(), *self.special.items()]:
            self.strings[i] = string
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", WHITE)).findall
        self.words = re.compile(f"[^{WHITE}]+").findall
        self.normalizer, self.splitter = _library_steps(spec, splits[0])
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word that are merged each on its own.

        Beyond the Latin, Greek and Cyrillic letters, the tokenizers library decides: its
        Unicode tables may be of another version than Python's.
        """
        if not word.isascii() and max(word) > "\u052f":
            return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]
        word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return [word] if word.isalpha() else self.pieces(word)

    def _learn(self, words: set[str]) -> None:
        """Encode words that are new to this task."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
        pieces = {word: self._pieces(word) for word in words}
        unique = list({piece for found in pieces.values() for piece in found})
        ids = dict(zip(unique, self.merger.encode([piece.encode() for piece in unique], self.inner, self.final), strict=True))
        for word, found in pieces.items():
            self.known[word] = ids[found[0]] if len(found) == 1 else b"".join([ids[piece] for piece in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four little-endian bytes each."""
        cut = [self.specials.split(text) if self.specials and "<" in text else [text] for text in texts]
        words = [[self.words(part) if i % 2 == 0 else part for i, part in enumerate(parts)] for parts in cut]
        new = {word for parts in words for part in parts[::2] for word in part}
        if not new <= self.known.keys():
            missing = new.difference(self.known)
            self._learn(new if len(self.known) + len(missing) > CACHED_WORDS else missing)
        known = self.known
        return [
            b"".join([self.special[part].to_bytes(4, "little") if i % 2 else b"".join([known[w] for w in part]) for i, part in enumerate(parts)])
            for parts in words
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by blanks, as a file without a decoder has it."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer(SparkFiles.get(name))


def _mapped(df: DataFrame, source: str, target: T.StructField, tokenizer_file: str, work) -> DataFrame:
    """Add a column that ``work`` makes of another one, slice by slice, in place of any of its name."""
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c != target.name or c == source])
    schema = T.StructType([*(f for f in df.schema.fields if f.name != target.name), target])
    kind = pa.binary() if isinstance(target.dataType, T.BinaryType) else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            for part in slices(batch, source):
                made = pa.array(work(tokenizer, part[source].to_pylist()), kind)
                others = [i for i, c in enumerate(part.schema.names) if c != target.name]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in others), made], [*(part.schema.names[i] for i in others), target.name])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, tokenizer_file: str, column: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as binary, four little-endian bytes an id.

    A null or empty text has no ids. Special tokens written out in a text get
    their own ids; none are added. A column named ``into`` is replaced.
    """
    return _mapped(df, column, T.StructField(into, T.BinaryType()), tokenizer_file, lambda t, texts: t.encode([x or "" for x in texts]))


def decode(df: DataFrame, tokenizer_file: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that binary token ids stand for; null or no ids give an empty text."""
    return _mapped(df, column, T.StructField(into, T.StringType()), tokenizer_file, lambda t, ids: [t.decode(x or b"") for x in ids])

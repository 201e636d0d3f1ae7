"""Byte-level BPE: encode texts into token ids and decode ids into the same bytes.

Where pre-tokens begin is found without a regular expression: each character becomes a symbol, a
symbol stands for a transition function over a few states, and because composing functions is
associative, a long array is scanned as many blocks side by side. Slices between boundaries are
merged once each and cached. Ids travel as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.pair_merging import MergeTable
from retail_marts.llm.text_arrays import LETTER, NUMBER, OTHER, SPACE, character_classes, chunks, code_points
from retail_marts.llm.token_counts import shared_file
from retail_marts.llm.word_cache import WordCache

# What a character does: take part in a run of letters, digits or others; white space that more white
# space (or the end) follows; the last white space before a word, which joins the word only if it
# is U+0020; an apostrophe that opens a contraction of two or three characters.
_LETTERS, _DIGITS, _OTHERS, _GAP, _JOINS, _LAST, _SHORT, _LONG = range(8)
# What came before: nothing to continue, one of the runs, a gap, a joining space, or one or two
# characters left of a contraction.
_FRESH, _IN_LETTERS, _IN_DIGITS, _IN_OTHERS, _IN_GAP, _AFTER_SPACE, _ONE_LEFT, _TWO_LEFT = range(8)
_BEGINS = 8  # added to the next state where the character begins a pre-token


def _transitions() -> np.ndarray:
    table = np.zeros((16, 8), np.uint8)
    continues = {_LETTERS: _IN_LETTERS, _DIGITS: _IN_DIGITS, _OTHERS: _IN_OTHERS, _GAP: _IN_GAP}
    for symbol in range(8):
        for state in range(8):
            if state == _TWO_LEFT:
                to = _ONE_LEFT
            elif state == _ONE_LEFT:
                to = _FRESH
            elif symbol in continues:
                joined = state == continues[symbol] or state == _AFTER_SPACE and symbol != _GAP
                to = continues[symbol] + (0 if joined else _BEGINS)
            elif symbol == _JOINS:
                to = _AFTER_SPACE + _BEGINS
            elif symbol == _LAST:
                to = _FRESH + _BEGINS
            elif state in (_AFTER_SPACE, _IN_OTHERS):
                to = _IN_OTHERS
            else:
                to = (_ONE_LEFT if symbol == _SHORT else _TWO_LEFT) + _BEGINS
            table[symbol, state] = to
    table[8:] = table[:8, _FRESH:_FRESH + 1]  # the first character of a text forgets what came before
    return table


_TABLE = _transitions()
_SYMBOL_OF_CLASS = np.array([_OTHERS, _LETTERS, _DIGITS, _GAP], np.uint8)
_BLOCK = 256


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    kind = character_classes()[points]
    symbol = _SYMBOL_OF_CLASS.take(kind)
    ends = np.zeros(len(points) + 3, bool)
    ends[np.append(firsts[1:], len(points))] = True  # a text begins here, so the last one ended
    ends[len(points):] = True
    after = np.append(kind, [SPACE] * 3)
    last = (kind == SPACE) & (after[1:len(kind) + 1] != SPACE) & ~ends[1:len(kind) + 1]
    symbol[last] = np.where(points[last] == 32, _JOINS, _LAST)
    quotes = np.flatnonzero(points == 39)
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        open1, open2 = ~ends[quotes + 1], ~ends[quotes + 1] & ~ends[quotes + 2]
        pair = one.astype(np.int64) * 1000 + two
        long = open2 & np.isin(pair, [ord(a) * 1000 + ord(b) for a, b in ("re", "ve", "ll")])
        symbol[quotes[open1 & np.isin(one, list(map(ord, "stmd")))]] = _SHORT
        symbol[quotes[long]] = _LONG
    symbol[firsts] += 8
    return symbol


def boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where pre-tokens begin in the concatenation of non-empty ``texts``, and where texts begin."""
    points = code_points("".join(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.cumsum(sizes) - sizes
    every = _symbols(points, firsts)
    # A symbol that repeats leaves the state as it is, but within three characters of an apostrophe.
    matters = np.append(True, every[1:] != every[:-1])
    quotes = np.flatnonzero((every & 7) >= _SHORT)
    for k in (1, 2, 3):
        matters[np.minimum(quotes + k, len(every) - 1)] = True
    matters[firsts] = True
    place = np.flatnonzero(matters)
    symbol = every[place]
    width = -(-len(symbol) // _BLOCK)
    blocks = np.append(symbol, np.zeros(width * _BLOCK - len(symbol), np.uint8)).reshape(width, _BLOCK).T.copy()
    whole = np.tile(np.arange(8, dtype=np.uint8), (width, 1))  # each block as one function of its first state
    for row in blocks:
        whole = _TABLE[row[:, None], whole] & 7
    state = np.zeros(width, np.uint8)
    for i, function in enumerate(whole[:-1].tolist()):
        state[i + 1] = function[state[i]]
    begins = np.empty((_BLOCK, width), bool)
    for i, row in enumerate(blocks):
        step = _TABLE[row, state]
        begins[i], state = step >= _BEGINS, step & 7
    return place[begins.T.reshape(-1)[:len(symbol)]], firsts


def cut(text: str, starts: np.ndarray) -> list[str]:
    """The slices of a non-empty ``text`` that begin at ``starts``, the first of which is 0."""
    mark = next(c for c in map(chr, range(0x110000)) if c not in text)  # most texts lack the first few
    marked = np.insert(code_points(text), starts[1:], ord(mark))
    return marked.tobytes().decode("utf-32-le", "surrogatepass").split(mark)


class ByteBpe:
    """A vocabulary of byte strings with ranks, which are also the ids."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as f:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.table = MergeTable({t: (i, i) for t, i in self.ids.items()}, {})
        self.atoms = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.bytes = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.bytes[i] = token
        self.cached = WordCache()

    def _learn(self, slices: list[str]) -> None:
        coded = [s.encode("utf-8", "surrogatepass") for s in slices]
        whole = [self.ids.get(b) for b in coded]
        self.cached.update((s, i.to_bytes(4, "little")) for s, i in zip(slices, whole) if i is not None)
        rest = [k for k, i in enumerate(whole) if i is None]
        sizes = np.fromiter((len(coded[k]) for k in rest), np.int64, len(rest))
        ids, sizes = self.table.merge(self.atoms[np.frombuffer(b"".join(coded[k] for k in rest), np.uint8)], sizes)
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.cached.update((slices[k], packed[a:b]) for k, a, b in zip(rest, [0, *ends], ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; nothing for None and the empty text."""
        out = [b""] * len(texts)
        for first, part in chunks(texts):
            full = [i for i, t in enumerate(part) if t]
            if not full:
                continue
            joined = "".join(part)
            starts, firsts = boundaries([part[i] for i in full])
            slices = cut(joined, starts)
            distinct = set(slices)
            new = self.cached.missing(distinct)
            if new:
                self._learn(list(new))
            owner = np.append(np.searchsorted(starts, firsts), len(slices)).tolist()
            for i, a, b in zip(full, owner, owner[1:]):
                out[first + i] = b"".join(map(self.cached.__getitem__, slices[a:b]))
        return out

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        return [b"".join(map(self.bytes.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed]


@lru_cache(maxsize=2)
def _codec(ranks_file: str) -> ByteBpe:
    return ByteBpe(ranks_file)


def encoded(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """Each whole text as packed token ids (binary, four bytes an id)."""
    name = shared_file(spark, ranks_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_codec(SparkFiles.get(name)).encode(texts.tolist()), dtype=object)

    return encode(text)


def decoded(spark: SparkSession, ranks_file: str, ids: Column) -> Column:
    """The bytes that packed token ids stand for."""
    name = shared_file(spark, ranks_file)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series(_codec(SparkFiles.get(name)).decode(packed.tolist()), dtype=object)

    return decode(ids)

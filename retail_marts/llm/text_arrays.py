"""Texts as numpy arrays: character classes, and tokens with 64-bit hashes.

A batch of texts becomes one array of code points, so finding and hashing its tokens takes a
few array operations whatever the number of texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CHUNK_CHARS = 250_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    of = {"L": LETTER, "N": NUMBER}
    table = np.full(0x110000, OTHER, np.uint8)
    assigned = 0x40000  # no letters or numbers lie beyond
    table[:assigned] = np.fromiter((of.get(unicodedata.category(chr(i))[0], OTHER) for i in range(assigned)), np.uint8, assigned)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


def _power_table(n: int, base: np.uint64) -> np.ndarray:
    return _powers(max(2 * CHUNK_CHARS, 1 << (n - 1).bit_length()), int(base))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Tokens:
    """Tokens of a list of texts, in order. ``text``: which text; ``start``: code point offset
    in that text; ``length``: in code points; ``hash``: of the token's characters."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    prefixes: dict[int, np.ndarray]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights=values, minlength=self.n_texts)


def tokens(texts: list[str], symbols: bool = True, prefix_lengths: tuple[int, ...] = ()) -> Tokens:
    """Runs of letters and digits and, if asked for, runs of symbols. ``prefixes`` holds, for
    each asked length, the hash of every token's first characters (0: the token is shorter)."""
    joined = code_points("\n".join(texts) + "\n")
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    kind = character_classes()[joined]
    kind = np.where(kind == SPACE, 0, np.where(kind == OTHER, 2 if symbols else 0, 1)).astype(np.int8)
    starts = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
    ends = np.append(starts[1:], len(kind))
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * _power_table(len(joined), _BASE))))
    inverse = _power_table(len(joined) + 1, _BASE_INVERSE)
    text_ends = np.cumsum(sizes)
    owner = np.searchsorted(text_ends, starts, side="right")
    prefixes = {
        k: np.where(ends - starts >= k, mixed((total[np.minimum(starts + k, ends)] - total[starts]) * inverse[starts] + np.uint64(k)), np.uint64(0))
        for k in prefix_lengths
    }
    return Tokens(len(texts), owner, starts - (text_ends - sizes)[owner], ends - starts, mixed((total[ends] - total[starts]) * inverse[starts]), prefixes)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``CHUNK_CHARS`` in total with the position of the first; a
    longer text stands alone. None counts as the empty text."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if part and size + len(text) > CHUNK_CHARS:
            yield first, part
            first, size, part = i, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield first, part

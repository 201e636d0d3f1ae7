"""Byte-pair merging of many sequences at once.

Pre-tokens are kept as one ragged numpy array. In each step every unfinished sequence merges its
lowest-ranked adjacent pair (the leftmost one on a tie), which is the order that a one-by-one
merger takes, so the result is the same. Sequences too long for this are merged with a heap.
"""

from __future__ import annotations

import heapq
import numpy as np

LONG_SEQUENCE = 512
_NONE = np.iinfo(np.int64).max
_SMALL = 256  # where both symbols of a pair are below this, a table says which pair it is


class MergeTable:
    """Which pairs of symbols merge, into what and in which order.

    ``pieces`` maps each piece (text or bytes) to its id and rank; ``atoms`` maps the smallest
    units to ids. A piece can arise from every split into two known parts.
    """

    def __init__(self, pieces: dict, atoms: dict) -> None:
        ids = atoms | {piece: i for piece, (i, _) in pieces.items()}
        self.base = max(ids.values(), default=0) + 1
        left, right, rank, merged = [], [], [], []
        for piece, (i, r) in pieces.items():
            for k in range(1, len(piece)):
                a, b = ids.get(piece[:k]), ids.get(piece[k:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), rank.append(r), merged.append(i)
        keys = np.array(left, np.int64) * self.base + np.array(right, np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], _NONE)
        self.ranks = np.append(np.array(rank, np.int64)[order], 0)
        self.merged = np.append(np.array(merged, np.int64)[order], 0)
        self.by_key = None
        small = np.arange(_SMALL, dtype=np.int64)
        self.of_small = np.searchsorted(self.keys, np.add.outer(small * self.base, small).ravel())

    def _order(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair merges (rank, then position ``at``) and what it becomes."""
        key = left * self.base + right
        if len(key) and max(left.max(), right.max()) < _SMALL:  # single bytes, by far the most pairs to look up
            found = self.of_small[left * _SMALL + right]
        else:
            found = np.searchsorted(self.keys, key)
        return np.where(self.keys[found] == key, (self.ranks[found] << 32) + at, _NONE), self.merged[found]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that survive in each sequence and their number. ``symbols`` holds the atom ids
        of all sequences end to end, ``sizes`` the length of each."""
        symbols, sizes = np.asarray(symbols, np.int64), np.asarray(sizes, np.int64)
        name = np.repeat(np.arange(len(sizes)), sizes)
        finished = []
        if (long := np.flatnonzero(sizes > LONG_SEQUENCE)).size:
            ends = np.cumsum(sizes)
            for i in long.tolist():
                merged = self._merge_long(symbols[ends[i] - sizes[i]:ends[i]])
                finished.append((np.full(len(merged), i), merged))
            short = sizes[name] <= LONG_SEQUENCE
            symbols, name = symbols[short], name[short]
        at = np.arange(len(symbols))
        ends_here = np.append(name[1:] != name[:-1], True) if len(name) else np.zeros(0, bool)
        order, becomes = self._order(symbols, np.append(symbols[1:], 0), at)
        order[ends_here] = _NONE
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], ends_here[:-1])))
            length = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(order, starts)
            where = np.flatnonzero((order == np.repeat(best, length)) & (order != _NONE))
            active = np.repeat(best != _NONE, length)
            if not active.all():
                finished.append((name[~active], symbols[~active]))
            symbols[where] = becomes[where]
            ends_here[where] = ends_here[where + 1]
            keep = active
            keep[where + 1] = False
            place = np.cumsum(keep) - 1
            where = place[where]
            symbols, name, at, ends_here, order, becomes = (x[keep] for x in (symbols, name, at, ends_here, order, becomes))
            for i in (where, where[(where > 0)] - 1):
                i = i[~ends_here[i]]
                order[i], becomes[i] = self._order(symbols[i], symbols[i + 1], at[i])
            order[where[ends_here[where]]] = _NONE
        if not finished:
            return symbols, sizes
        name, symbols = (np.concatenate(x) for x in zip(*finished))
        return symbols[np.argsort(name, kind="stable")], np.bincount(name, minlength=len(sizes))

    def _merge_long(self, sequence: np.ndarray) -> np.ndarray:
        if self.by_key is None:
            self.by_key = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        symbols = sequence.tolist()
        following, preceding = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and following[i] < len(symbols) and (found := self.by_key.get(key := symbols[i] * self.base + symbols[following[i]])):
                heapq.heappush(queue, (found[0], i, key))

        for i in range(len(symbols) - 1):
            offer(i)
        while queue:
            _, i, key = heapq.heappop(queue)
            j = following[i]
            if symbols[i] < 0 or j >= len(symbols) or symbols[i] * self.base + symbols[j] != key:
                continue
            symbols[i], symbols[j], following[i] = self.by_key[key][1], -1, following[j]
            if following[i] < len(symbols):
                preceding[following[i]] = i
            offer(preceding[i])
            offer(i)
        return np.array([s for s in symbols if s >= 0], np.int64)

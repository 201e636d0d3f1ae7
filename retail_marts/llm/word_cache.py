"""What a task has worked out for each word, in bounded memory."""

from __future__ import annotations

from itertools import filterfalse

ENTRY_BYTES = 200  # a short key, its value and their place in the table


class WordCache(dict):
    """Forgets everything at once when it would hold more than ``max_bytes``, about."""

    def __init__(self, max_bytes: int = 60_000_000) -> None:
        super().__init__()
        self.max_bytes, self.held = max_bytes, 0

    def missing(self, words: set[str]) -> set[str]:
        """Those of ``words`` to work out and add now; afterwards all of them are there."""
        new = set(filterfalse(self.__contains__, words))  # difference() would walk through the whole cache
        self.held += self._size(new)
        if self.held > self.max_bytes:
            self.clear()
            new, self.held = words, self._size(words)
        return new

    @staticmethod
    def _size(words: set[str]) -> int:
        return ENTRY_BYTES * len(words) + 4 * sum(map(len, words))

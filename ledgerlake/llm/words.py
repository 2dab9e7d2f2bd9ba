"""Values of distinct words, worked out once per Python worker."""

from __future__ import annotations

from collections.abc import Callable


class WordTable(dict):
    """Maps a word to ``compute(word)``, which runs when the word is first met.

    Text repeats its words, so most lookups are plain dictionary reads.  A table
    that has taken in ``limit`` characters starts anew.  This bounds its memory in
    texts without spaces too, whose words are whole texts, and changes no value.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 3_000_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.taken = 0

    def __missing__(self, word):
        if self.taken > self.limit:
            self.clear()
            self.taken = 0
        self.taken += len(word) + 1
        value = self[word] = self.compute(word)
        return value

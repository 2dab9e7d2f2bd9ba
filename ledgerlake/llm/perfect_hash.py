"""A minimal perfect hash over a fixed set of integer keys."""

from __future__ import annotations

import numpy as np


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 2**64 - 1)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level hashes the keys that earlier levels left over; a key alone in its
    place takes the next number, the others go on to the next level.  The keys
    are kept by number, so that any other key is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.zeros(len(keys), dtype=np.int64)
        self._levels: list[np.ndarray] = []
        first, left = 0, keys
        while len(left):
            places = _places(left, len(self._levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            numbers = np.where(alone, first + np.cumsum(alone) - 1, -1).astype(np.int32)
            self._levels.append(numbers)
            settled = alone[places]
            self.keys[numbers[places[settled]]] = left[settled]
            first, left = first + int(alone.sum()), left[~settled]

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys outside the set."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_at = np.arange(len(keys))
        for level, numbers in enumerate(self._levels):
            at = numbers[_places(keys[open_at], level, len(numbers))]
            found[open_at[at >= 0]] = at[at >= 0]
            open_at = open_at[at < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)

"""Work done once for text pieces that occur again and again, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from gridpulse.llm.words import TextBytes


class KnownPieces:
    """Remembers the ids or the count that `make` gives for each text piece, for up to `limit` pieces; then starts anew.

    `make` takes a list of strings and returns their ids, one after the other, and how many each string has.
    """

    def __init__(self, make: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self.make, self.limit = make, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def look_up(self, text: TextBytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each span begin in `self.ids`, and how many they are."""
        keys, first, back = np.unique(text.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            if len(self.keys) + new.sum() > self.limit and len(self.keys):
                self._clear()
                return self.look_up(text, starts, ends)
            data = text.data.tobytes()
            ids, sizes = self.make([data[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts, self.sizes = np.insert(self.starts, at[new], begin), np.insert(self.sizes, at[new], sizes)
            self.keys = np.insert(self.keys, at[new], keys[new])
        at = np.searchsorted(self.keys, keys)
        return self.starts[at][back], self.sizes[at][back]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)

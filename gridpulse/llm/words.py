"""Whole texts as numpy arrays: where words lie in the UTF-8 bytes, and 64-bit hashes of words and word sequences.

Texts arrive in Arrow batches. A batch is taken in blocks of a few megabytes, so memory stays bounded by the block or,
if it is longer, by the longest single text. Nothing is done per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

#: ASCII white space, the only bytes that part words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, cut so that one block holds at most `limit` bytes of text, or a single text."""
    for batch in batches:
        ends = np.cumsum(np.diff(TextBytes(batch[column]).bounds))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


@cache
def _codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(1).integers(0, MASK, 256, np.uint64, endpoint=True)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class TextBytes:
    """The UTF-8 bytes of several texts, one after the other; text i lies between bounds[i] and bounds[i + 1]."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1] or bytes(8), np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        self.data, self.bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes that are `inside`; no run goes beyond its text."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~SPACE[self.data])

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """Index of the text in which each start lies."""
        return np.searchsorted(self.bounds, starts, "right") - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return np.diff(total[self.bounds])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A polynomial hash of the bytes in each span; `lower` takes A-Z as a-z."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_codes(lower)[self.data] * _powers(BASE, size)[: len(self.data)], out=total[1:])
        back = _powers(pow(BASE, -1, 1 << 64), size)
        return mixed((total[ends] - total[starts]) * back[starts])


def sequences(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of one text, and the index of the first word of each."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    first = np.flatnonzero(owner[:count] == owner[n - 1 : n - 1 + count]) if count else np.zeros(0, np.int64)
    return mixed(total[first]), first

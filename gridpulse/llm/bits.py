"""Compact integer arrays: fixed-width bit packing and Elias-Fano sequences."""

from __future__ import annotations

import numpy as np

#: Numbers in a block; a block of b-bit numbers fills b whole 64-bit words.
BLOCK = 64


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids, filled up with zeros to whole blocks, in `bits` bits each."""
    ids = np.pad(ids.astype(np.uint64), (0, -len(ids) % BLOCK)).reshape(-1, BLOCK)
    words = np.zeros((len(ids), bits), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= ids[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= ids[:, k] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    words = words.reshape(-1, bits)
    ids = np.empty((len(words), BLOCK), np.uint64)
    for k in range(BLOCK):
        word, shift = divmod(k * bits, 64)
        ids[:, k] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            ids[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return (ids & np.uint64((1 << bits) - 1)).reshape(-1).astype(np.uint32)


def take(words: np.ndarray, bits: int, at: np.ndarray) -> np.ndarray:
    """The packed numbers at the given places; one word must follow the last block."""
    if not bits:
        return np.zeros(len(at), np.uint64)
    word, shift = np.divmod(at.astype(np.uint64) * np.uint64(bits), np.uint64(64))
    low = words[word] >> shift
    high = (words[word + np.uint64(1)] << (np.uint64(63) - shift)) << np.uint64(1)
    return (low | high) & np.uint64((1 << bits) - 1)


def _select(before: np.ndarray, words: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Places of the set bits with the given numbers; `before` counts the set bits ahead of each word."""
    word = np.searchsorted(before, number, "right") - 1
    left, rest = number - before[word], words[word]
    place = 64 * word
    for step in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(rest & np.uint64((1 << step) - 1)).astype(np.int64)
        beyond = left >= count
        left = left - count * beyond
        rest = np.where(beyond, rest >> np.uint64(step), rest)
        place += step * beyond
    return place


class EliasFano:
    """A sorted sequence of distinct 64-bit numbers in about two bits each more than their gaps need.

    Low bits are packed at a fixed width. High bits are in unary code: a zero closes each group of numbers with equal
    high bits. `arrays` holds everything, so a sequence can be written to a file and mapped back.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.low, self.unary, self.zeros = arrays["low"], arrays["unary"], arrays["zeros"]
        self.base, self.size, self.bits, self.groups = (int(x) for x in arrays["head"])

    @staticmethod
    def of(values: np.ndarray) -> EliasFano:
        size = len(values)
        base, span = (int(values[0]), int(values[-1]) - int(values[0]) + 1) if size else (0, 1)
        bits = max(0, (span // max(size, 1)).bit_length() - 1)
        values = values - np.uint64(base)
        high = (values >> np.uint64(bits)).astype(np.int64)
        groups = int(high[-1]) + 1 if size else 0
        marks = np.zeros(-(-(size + groups) // 64) * 64, np.uint8)
        marks[high + np.arange(size)] = 1
        unary = np.packbits(marks, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(unary).astype(np.int64))])
        low = pack(values & np.uint64((1 << bits) - 1), bits) if bits else np.zeros(0, np.uint64)
        head = np.array([base, size, bits, groups], np.uint64)
        return EliasFano({"low": np.append(low, np.uint64(0)), "unary": unary, "zeros": zeros, "head": head})

    def _group_end(self, group: np.ndarray) -> np.ndarray:
        """Numbers up to the end of each group, found at the zero that closes it."""
        return _select(self.zeros, ~self.unary, group) - group

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        ones = 64 * np.arange(len(self.zeros)) - self.zeros
        high = (_select(ones, self.unary, at) - at).astype(np.uint64)
        return np.uint64(self.base) + ((high << np.uint64(self.bits)) | take(self.low, self.bits, at))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: a search for its successor within its group."""
        found = np.full(len(values), -1)
        values = values - np.uint64(self.base)
        high = values >> np.uint64(self.bits)
        some = np.flatnonzero(high < np.uint64(self.groups))
        high, low = high[some].astype(np.int64), values[some] & np.uint64((1 << self.bits) - 1)
        end = self._group_end(high)
        begin = np.where(high > 0, self._group_end(np.maximum(high - 1, 0)), 0)
        last = end.copy()
        while (open_ := np.flatnonzero(begin < end)).size:
            middle = (begin[open_] + end[open_]) // 2
            less = take(self.low, self.bits, middle) < low[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        there = np.flatnonzero(begin < last)
        same = there[take(self.low, self.bits, begin[there]) == low[there]]
        found[some[same]] = begin[same]
        return found

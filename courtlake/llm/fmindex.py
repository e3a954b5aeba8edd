"""A compressed full-text index over words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector in 64-bit blocks with the count of ones before each block."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each of ``ends``."""
        block = ends >> 6
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class WordIndex:
    """FM-index: the Burrows-Wheeler transform of ``codes`` in a wavelet tree, with its suffix order.

    ``codes`` are word numbers from 1; 0 ends each text.  Suffixes are ordered by their first ``depth`` words or
    more, which is enough to search for patterns of that length.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        rank, width = codes.astype(np.int64), 1
        while width < depth + 1:
            later = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))[:len(rank)]
            rank = np.unique(rank * (int(rank.max()) + 1) + later if width > 1 else rank * (int(codes.max()) + 1) + later,
                             return_inverse=True)[1].astype(np.int64)
            width *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.smaller = np.append(0, np.cumsum(np.bincount(codes)))
        level, self.levels = codes[self.suffixes - 1], []
        self.height = int(codes.max()).bit_length()
        for shift in range(self.height - 1, -1, -1):
            bit = (level >> shift) & 1
            self.levels.append(Bits(bit))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.base = self.descend(np.arange(len(self.smaller) - 1), np.zeros(len(self.smaller) - 1, np.int64))

    def descend(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, bits in zip(range(self.height - 1, -1, -1), self.levels):
            ones = bits.ones(ends)
            ends = np.where((words >> shift) & 1, bits.zeros + ones, ends - ones)
        return ends

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns with ``words`` put before them."""
        start = self.smaller[words] - self.base[words]
        return start + self.descend(words, low), start + self.descend(words, high)


def earlier_matches(codes: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that also start earlier in ``codes`` (texts ended by 0).

    The matching statistics of each window's end grow word by word, to the left, while another occurrence
    remains.  Windows that reach ``size`` are repeated; all but the first of their occurrences are returned.
    """
    if len(codes) <= size:
        return np.empty(0, np.int64)
    index = WordIndex(codes, size)
    ends = np.append(0, np.cumsum(codes == 0))
    starts = np.flatnonzero(ends[size:] == ends[:-size])
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(codes), np.int64)
    for step in range(size - 1, -1, -1):
        low, high = index.extend(codes[starts + step], low, high)
        repeated = high - low > 1
        starts, low, high = starts[repeated], low[repeated], high[repeated]
    if not len(starts):
        return starts
    ranges, inverse = np.unique(low, return_inverse=True)
    first = np.full(len(ranges), len(codes))
    np.minimum.at(first, inverse, starts)
    return starts[starts > first[inverse]]

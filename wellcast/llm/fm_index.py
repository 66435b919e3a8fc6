"""A compressed index of a text of numbers that finds runs of numbers from their end to their start.

The text's places are sorted by what follows them, and each is represented by the
number just before it.  A wavelet tree stores these numbers bit by bit and tells
how often any of them occurs before a row, which is all that it takes to go from
the rows that begin with some run to those that begin with one more number before
it.  Many runs are looked up at the same time.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits that know how many are set before each place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """How often each number below ``2 ** n_bits`` occurs before any place."""

    def __init__(self, values: np.ndarray, n_bits: int):
        self.levels = []
        for bit in reversed(range(n_bits)):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int(len(ones) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        every = np.arange(1 << n_bits)
        self.starts = self.place(every, np.zeros_like(every))

    def place(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(value >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.place(value, at) - self.starts[value]


class FmIndex:
    """An index of ``text`` for runs of up to ``depth`` numbers.

    0 stands between parts of the text and at its end, and is never looked up.
    ``order`` has the place in the text of each row.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = depth
        rank, known = text.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
            rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1]
            known += step
        self.order = np.argsort(rank, kind="stable")
        #: The first row of each different run.
        self.heads = np.flatnonzero(np.diff(rank[self.order], prepend=-1))
        counts = np.bincount(text)
        self.first = np.append(0, np.cumsum(counts))
        self.tree = WaveletTree(text[self.order - 1], max(1, int(len(counts) - 1).bit_length()))

    def repeated(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs of ``depth`` numbers, from ``starts`` on in ``text``, are in the index twice or more, and their first rows.

        A run is followed to its start only as long as it has more than one match.
        """
        which = np.arange(len(starts))
        number = text[starts + self.depth - 1]
        low, high = self.first[number], self.first[number + 1]
        for back in range(self.depth - 2, -1, -1):
            more = high - low > 1
            which, low, high = which[more], low[more], high[more]
            number = text[starts[which] + back]
            low = self.first[number] + self.tree.count(number, low)
            high = self.first[number] + self.tree.count(number, high)
        more = high - low > 1
        return which[more], low[more]

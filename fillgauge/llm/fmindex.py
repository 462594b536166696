"""A compressed full-text index over many short sequences of numbers."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts the ones before any place; takes 1.5 bits each."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words)
        self.before = (np.cumsum(ones) - ones).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
    """Where suffixes begin, in order; every zero ends a sequence and differs from all others."""
    ends = text == 0
    ranks = np.where(ends, np.cumsum(ends) - 1, ends.sum() + text).astype(np.int64)
    span, n = 1, len(text)
    while True:
        following = np.zeros(n, np.int64)
        following[:-span] = ranks[span:] + 1
        keys = ranks * (n + int(ranks.max()) + 2) + following
        order = np.argsort(keys)
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
        span *= 2
        if span > longest or span >= n:
            return order


class Index:
    """Counts how often a pattern occurs in weighted sequences, from its last number to its first.

    The last column of the sorted suffixes is kept in a wavelet tree, one bit
    vector per binary digit of its numbers.
    """

    def __init__(self, numbers: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> None:
        """``starts``: where each sequence begins, and the end of the last."""
        sizes = np.diff(starts)
        self.known, symbols = np.unique(numbers, return_inverse=True)
        text = np.insert(symbols + 1, starts[1:], 0)
        order = _sorted_suffixes(text, int(sizes.max()) + 1)
        column = text[order - 1]
        self.first = np.cumsum(np.bincount(text, minlength=len(self.known) + 1))
        self.first = np.concatenate([[0], self.first[:-1]])  # of the suffixes that begin with a number
        behind = np.repeat(weights, sizes + 1)[order]
        self.weight = np.concatenate([[0], np.cumsum(behind)])
        self.levels: list[tuple[int, _Bits, int]] = []
        for digit in range(int(len(self.known)).bit_length() - 1, -1, -1):
            bits = (column >> digit & 1).astype(bool)
            self.levels.append((digit, _Bits(bits), int((~bits).sum())))
            column = np.concatenate([column[~bits], column[bits]])
        self.text = text
        self.zero = self._down(np.arange(len(self.known) + 1), np.zeros(len(self.known) + 1, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol and then with what ``low`` to ``high`` begin with."""
        both = self._down(np.tile(symbols, 2), np.concatenate([low, high])) - np.tile(self.zero[symbols] - self.first[symbols], 2)
        return both[: len(symbols)], both[len(symbols) :]

    def matched(self, ends: np.ndarray, length: int) -> np.ndarray:
        """How many of the ``length`` numbers before each end of the indexed text occur together more than once, from the last one back."""
        done = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        live = np.arange(len(ends))
        for step in range(length):
            low, high = self.extend(self.text[ends[live] - 1 - step], low, high)
            more = self.weight[high] - self.weight[low] > 1
            live, low, high = live[more], low[more], high[more]
            done[live] = step + 1
            if not len(live):
                break
        return done

"""A compressed full-text index (FM-index) over passages of words."""

from __future__ import annotations

import numpy as np


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``symbols`` start, in sorted order. Symbol 0 ends a passage;
    of two such ends the earlier one is the smaller."""
    size = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    step = 1
    while True:
        following = np.append(rank[step:] + 1, np.zeros(min(step, size), np.int64))
        key = rank * (int(rank.max(initial=0)) + 2 + size) + following
        order = np.argsort(key)
        new = np.append(False, key[order][1:] != key[order][:-1])
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        if new.sum() == size - 1:
            return order
        step *= 2


class _Bits:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]).astype(np.int32)
        self.zeros = int(len(bits) - bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WordIndex:
    """Backward search over passages.

    ``words`` are the keys of all words of all passages in a row, ``sizes`` the words of
    each, ``weights`` how often each passage stands for. The last column of the sorted
    suffixes is kept as a wavelet tree: a level of bits for each bit of a word's number.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, weights: np.ndarray):
        vocabulary, code = np.unique(words, return_inverse=True)
        ends = np.cumsum(sizes)
        self.symbols = np.insert(code + 1, ends, 0)  # an end after each passage
        self.starts = ends - sizes + np.arange(len(sizes))
        order = _suffix_order(self.symbols)
        weight = np.repeat(weights, sizes + 1)[order]
        self.weight_before = np.append(0, np.cumsum(weight))
        last = self.symbols[order - 1]
        self.levels = []
        for level in range(len(vocabulary).bit_length() - 1, -1, -1):
            bits = (last >> level & 1).astype(bool)
            self.levels.append((level, _Bits(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        every = np.arange(len(vocabulary) + 1)
        smaller = np.append(0, np.cumsum(np.bincount(self.symbols, minlength=len(every)))[:-1])
        self.offset = smaller - self._descend(np.zeros(len(every), np.int64), every)

    def _descend(self, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> level & 1, bits.zeros + ones, at - ones)
        return at

    def extended(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with a symbol followed by what starts those from ``low`` to before ``high``."""
        found = self._descend(np.concatenate([low, high]), np.concatenate([symbols, symbols])) + np.tile(self.offset[symbols], 2)
        return found[:len(low)], found[len(low):]

    def stretch(self, first: np.ndarray, last: np.ndarray, least: int = 2) -> np.ndarray:
        """The matching statistic of ``last``, a position in ``symbols``: where the longest
        sequence that ends there and occurs ``least`` times starts, but not before ``first``."""
        at, open_ = last.copy(), np.arange(len(last))
        low, high = np.zeros(len(last), np.int64), np.full(len(last), len(self.symbols))
        while len(open_):
            low, high = self.extended(low, high, self.symbols[at[open_]])
            found = self.weight_before[high] - self.weight_before[low] >= least
            at[open_[found]] -= 1
            more = found & (at[open_] >= first[open_])
            open_, low, high = open_[more], low[more], high[more]
        return at + 1

    def repeated_windows(self, windows: np.ndarray, width: int) -> np.ndarray:
        """For each passage a bit mask of its windows of ``width`` words that occur elsewhere.

        A stretch that is repeated settles all windows in it, one that is not settles those
        that contain it. The last window comes first, then the middle of what is left.
        """
        masks = np.zeros(len(windows), np.int64)
        passage, low, high = np.arange(len(windows)), np.zeros(len(windows), np.int64), windows - 1
        middle = high
        while len(passage):
            start = self.starts[passage]
            first = self.stretch(start + low, start + middle + width - 1) - start
            hit = first <= middle
            np.bitwise_or.at(masks, passage[hit], ((1 << (middle - first + 1)[hit]) - 1) << first[hit])
            left = np.where(hit, first, middle) - 1
            right = np.where(hit, middle + 1, first)
            passage, low, high = np.tile(passage, 2), np.concatenate([low, right]), np.concatenate([left, high])
            some = low <= high
            passage, low, high = passage[some], low[some], high[some]
            middle = (low + high + 1) // 2
        return masks

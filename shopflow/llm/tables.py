"""Sums and lookups by 64-bit key, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sum of their counts (one each by default)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[starts], np.diff(np.append(starts, len(keys)))
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class Tally:
    """Counts of keys that arrive in pieces, in bounded memory: when more than
    ``limit`` keys are held, their sums so far are handed out."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self.held, self.size = limit, [], 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.held.append(summed(keys))
        self.size += len(self.held[-1][0])
        if self.size > self.limit:
            keys, counts = self._merged()
            self.held, self.size = [(keys, counts)], len(keys)
            if self.size > self.limit // 2:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.held:
            yield self._merged()
            self.held, self.size = [], 0

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.held))
        return summed(keys, counts)


class Lookup:
    """Positions of distinct keys, found for whole arrays at once by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, _NONE, np.uint64)
        self.index = np.zeros(1 << self.bits, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(left):
            free = self.slots[at] == _NONE
            self.slots[at[free]] = keys[left[free]]
            placed = free & (self.slots[at] == keys[left])
            self.index[at[placed]] = left[placed]
            left, at = left[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        at = self._home(keys)
        slot = self.slots[at]
        out = np.where(slot == keys, self.index[at], -1)
        left = np.flatnonzero((slot != keys) & (slot != _NONE))
        at = at[left]
        while len(left):
            at = (at + 1) & ((1 << self.bits) - 1)
            slot = self.slots[at]
            hit = slot == keys[left]
            out[left[hit]] = self.index[at[hit]]
            more = ~hit & (slot != _NONE)
            left, at = left[more], at[more]
        return out

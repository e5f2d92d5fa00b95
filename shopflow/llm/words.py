"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Unless told otherwise, a word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return, and A-Z count as a-z. All words of a
slice of documents are hashed at once from running sums, with no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered() -> np.ndarray:
    """Byte table that maps A-Z to a-z and keeps all else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LETTER = mixed(lowered().astype(np.uint64) + np.uint64(1))
_CASED_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        held = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return held[:n]


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows in slices of at most ``limit`` bytes, or one row if it is longer:
    first row, last row, bytes and offsets from 0."""
    data, offsets = raw(column)
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each row where its words start and end."""
    hashes, starts, _ = word_spans(data, offsets)
    return hashes, np.searchsorted(starts, offsets) if len(data) else np.zeros(len(offsets), np.int64)


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE,
               cased: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with the first byte of each and the one after its last.
    ``space`` says for each byte value whether it stands between words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~space[data]
    inner = np.empty(len(data) + 1, bool)
    inner[1:-1] = word[1:] & word[:-1]
    inner[offsets] = False
    starts = np.flatnonzero(word & ~inner[:-1])
    ends = np.flatnonzero(word & ~inner[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED_LETTER if cased else _LETTER)[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts]), starts, ends


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the word sequence from each start to before its end."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_MULTIPLIER, len(words)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(words) + 1)[starts])

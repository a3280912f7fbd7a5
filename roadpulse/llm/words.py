"""Words, word windows and lines of whole Arrow text columns, as NumPy arrays.

A word is a maximal run of characters other than the space and the control
characters 9 to 13. All of these are single bytes in UTF-8, so words are found and
hashed on the column's bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is taken whole.
CHUNK_BYTES = (1 << 20) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can serve as a hash."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte; with `lower`, A-Z share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(length, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which `hashed_spans` gets the hash of any run of the values."""
    powers, _ = _powers(1 << max(CHUNK_BYTES, len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def hashed_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from each start to before its end, wherever the run lies."""
    _, inverse = _powers(1 << max(CHUNK_BYTES, len(sums) - 1).bit_length())
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


class TextChunk:
    """Consecutive texts of a column: their bytes and the bounds of each text.

    `first` is the row of the first text in its column. A null text has no bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self.rows = len(bounds) - 1
        self._sums: dict[bool, np.ndarray] = {}

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run without a byte marked in `breaks`, inside one text."""
        return self.runs(~breaks[self.data])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes that are `inside`, within one text."""
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.bounds] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        return np.flatnonzero(after & (cut | ~before)), np.flatnonzero(before & (cut | ~after))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; with `lower`, A-Z count as a-z."""
        if lower not in self._sums:
            self._sums[lower] = running_sums(_byte_values(lower)[self.data])
        return hashed_spans(self._sums[lower], starts, ends)

    def per_row(self, starts: np.ndarray) -> np.ndarray:
        """For each text, where its spans begin among `starts`; one more entry closes the last."""
        return np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_IS_SPACE)


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[TextChunk]:
    """Cut a text column into chunks of whole texts of about CHUNK_BYTES."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1
        to = min(max(to, row + 1), len(column))
        yield TextChunk(data[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row], row)
        row = to


def windows(hashes: np.ndarray, per_row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` consecutive words, and their bounds by text.

    A text with fewer words gives one window of all its words, one without words none.
    """
    n = np.diff(per_row)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    firsts = np.repeat(per_row[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    lengths = np.repeat(np.minimum(n, size), counts)
    out = lengths.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        out *= _WINDOW_BASE
        out += np.where(lengths > k, padded[firsts + k], np.uint64(0))
    return mixed(out), bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and their bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    starts = bounds[:-1]
    new[starts[starts < bounds[1:]]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]

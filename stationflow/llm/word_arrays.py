"""Words of whole text batches as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8 and
never part of a longer character, so words are found on the raw bytes of an
Arrow text column, without making one Python string per word.

Hashes are 64-bit polynomial hashes over prefix sums, so the hash of any run
of words (a shingle, a window) costs the same whatever its length.  They
depend on the content alone, never on the process or the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled this many bytes at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

SPACES = b" \t\n\x0b\x0c\r"
_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xC2B2AE3D27D4EB4B


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse; grown on demand."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, dtype=np.uint64)] * 2

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, base in enumerate(self._bases):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                self._tables[k] = np.cumprod(steps, dtype=np.uint64)
        return self._tables[0][:n], self._tables[1][:n]


_BYTE_POWERS = _Powers(_BYTE_BASE)
_WORD_POWERS = _Powers(_WORD_BASE)


class RunHashes:
    """Hashes of runs ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, powers: _Powers = _WORD_POWERS):
        up, self._down = powers.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:-1], dtype=np.uint64, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def raw(self, size: int) -> np.ndarray:
        """A cheaper hash of every run of ``size`` values; its high bits are the best."""
        return (self._sums[size:] - self._sums[:-size]) * self._down[:-size] * np.uint64(_BYTE_BASE)


def byte_hashes(data: np.ndarray) -> RunHashes:
    """Run hashes over the bytes of a buffer."""
    return RunHashes(_BYTE_VALUES[data], _BYTE_POWERS)


@dataclass
class TextSlice:
    """Consecutive rows of a text column: their bytes, and where each row starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice: byte range, hash, and for each row the range of its words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(part: TextSlice, lower: bool = False) -> Words:
    """The words of a slice; ``lower`` reads A-Z as a-z before hashing."""
    data = _LOWER[part.data] if lower else part.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(part.rows + 1, np.int64))
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = part.offsets[:-1][part.offsets[:-1] < len(data)]
    begins[rows] = solid[rows]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    lasts = part.offsets[1:][part.offsets[1:] > 0] - 1
    finishes[lasts] = solid[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(start, end, byte_hashes(data).of(start, end), np.searchsorted(start, part.offsets))

"""Words of many texts at once, as NumPy arrays over one UTF-8 buffer.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled in slices of a few
megabytes, so memory does not depend on the size of an Arrow batch; one
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.RandomState(20240501).randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; short tables are kept."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """A slice of texts: rows ``first`` to ``first + rows`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(SPACE[self.data], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = ~inside
        ends[1:] &= inside[:-1]
        ends[0] = False
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        joined = cuts[inside[cuts] & inside[cuts - 1]]
        begins[joined] = True
        ends[joined] = True
        return np.flatnonzero(begins), np.flatnonzero(ends)

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._spans[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, and the word count at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.word_offsets))

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; ``fold`` reads A-Z as a-z."""
        return span_hashes(self.data, self.starts, self.ends, fold)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """Hashes of byte spans that depend on their bytes alone."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    codes = (_FOLDED_CODES if fold else _BYTE_CODES)[data]
    codes *= _power_table(_BASE, n)
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])


def slices(column: pa.Array) -> Iterator[Texts]:
    """Cut a string or binary column into slices; NULL reads as empty."""
    column = column.cast(pa.binary()).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, n)
        part = offsets[first : last + 1]
        yield Texts(first, data[part[0] : part[-1]], part - part[0])
        first = last

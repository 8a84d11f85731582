"""Vectorised words of whole Arrow text columns: positions and 64-bit hashes without Python strings.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes are polynomial prefix sums modulo 2^64
over a random table of the bytes, finished with a mixing step, so that a word's
hash, and that of any run of words, costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 19) - 1
SLICE_ROWS = 1 << 13
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Also ends words at ASCII punctuation, for comparisons that shall not depend on it.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[c for c in range(128) if not chr(c).isalnum()]] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `size` powers of an odd base modulo 2^64, and their inverses; one table per base is kept."""
    key = int(base)
    if key not in _POWERS or len(_POWERS[key][0]) < size:
        size = 1 << max(16, (size - 1).bit_length())
        tables = np.full(size, key, np.uint64), np.full(size, pow(key, -1, 2**64), np.uint64)
        for table in tables:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
        _POWERS[key] = tables
    return _POWERS[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of several texts that lie one after another in one byte buffer.

    `start` and `end` are byte positions in `data`; `first[i]:first[i + 1]` are
    the words of text `i`; `offsets` are the texts' byte positions.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, apart: np.ndarray = _SPACE):
        self.data, self.offsets = data, offsets
        size = len(data)
        space = np.ones(size + 1, bool)
        space[:-1] = apart[data]
        bound = np.zeros(size + 1, bool)
        bound[offsets] = True
        before, after = bound.copy(), bound
        before[1:] |= space[:-1]
        after |= space
        self.start = np.flatnonzero(~space[:-1] & before[:-1])
        self.end = np.flatnonzero(~space[:-1] & after[1:]) + 1
        self.first = np.searchsorted(self.start, offsets)
        up, down = powers(_BYTE_BASE, size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:size], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * down[self.start])

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of `size` consecutive words inside one text: its first word, and its hash."""
        count = len(self.hash)
        if count < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        up, down = powers(_WORD_BASE, count + 1)
        total = np.zeros(count + 1, np.uint64)
        np.cumsum(self.hash * up[:count], out=total[1:])
        keep = np.ones(count - size + 1, bool)
        for back in range(1, size):
            at = self.first[1:-1] - back
            keep[at[(at >= 0) & (at < len(keep))]] = False
        at = np.flatnonzero(keep)
        return at, mix((total[at + size] - total[at]) * down[at] + np.uint64(size))


def slices(batch: pa.RecordBatch, column: str, lower: bool = False, apart: np.ndarray = _SPACE, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Cut a batch into row ranges of about `most` text bytes: first row, end row, words.

    A longer text stands alone, whole; a null text has no words.
    """
    text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if len(text) == 0:
        return
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2], np.uint8) if text.buffers()[2] is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(text):
        stop = min(max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1), row + SLICE_ROWS)
        yield row, stop, Words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], lower, apart)
        row = stop

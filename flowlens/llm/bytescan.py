"""Vectorised scans over the UTF-8 bytes of a batch of texts.

A batch of Arrow strings is one long byte buffer with offsets. The functions
here hash every word, word n-gram or byte window of such a buffer with a few
numpy passes instead of a Python loop over words. Hashes are polynomial, so
the hash of any slice comes from two entries of one running sum; all values
are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. Scratch arrays take about 60 times as much.
CHUNK_BYTES = 256 << 10

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = values.astype(U64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> U64(shift)
        x *= U64(factor)
    x ^= x >> U64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0xD1342543DE82EF95))

#: A to Z to a to z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        size = max(size, CHUNK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=U64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


class SliceHasher:
    """Hashes of arbitrary slices of one byte array."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every slice of ``width`` bytes, by its start."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count])


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about CHUNK_BYTES.

    Yields the index of the first row, the bytes, and the offsets of the rows
    in those bytes. A null is an empty text. A text longer than a chunk comes
    alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    rows = len(column)
    if not rows:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = (np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None
            else np.zeros(0, dtype=np.uint8))
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-separator bytes.

    No word crosses the end of a text. The third array holds, for each text,
    the index of its first word, and the number of words at the end.
    """
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets, side="left")


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes, by its first word."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=U64)
    for k in range(size):
        total = total * U64(_BASE) + words[k:k + count]
    return mix(total + U64(size))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)


def ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... n-1 for each length n, one after the other."""
    lengths = np.asarray(lengths, dtype=np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0, dtype=np.int64) - np.repeat(ends - lengths, lengths)

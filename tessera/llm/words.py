"""Array helpers over the raw bytes of text columns, used inside Spark tasks.

Words are maximal runs of bytes other than space and 0x09-0x0D.  In UTF-8 those bytes never
occur inside a longer character, so bytes and characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into slices of about ``limit`` bytes.

    Yields (first row, bytes, offsets of its rows in those bytes).  Nulls are empty texts; a
    longer text forms a slice of its own, so texts are always whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:n], _powers[1]


def span_hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``inside`` bytes from each start up to the next one."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(data))
    values = _BYTE_VALUE[data] * up
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts) * down[starts])


def word_starts(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(which bytes lie in words, where words start, index of the first word of each row and the end)."""
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return inside, starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with the index of each row's first word (and the end)."""
    if lower:
        data = ASCII_LOWER[data]
    inside, starts, bounds = word_starts(data, offsets)
    return span_hashes(data, inside, starts), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; a shorter text is one run."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        total = total * _BASE + words[i:i + count]
    return mix(total + np.uint64(min(size, len(words))))


def count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set entries of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

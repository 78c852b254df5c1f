"""Vectorised word and shingle hashing over Arrow string columns.

Python tasks receive texts as Arrow columns, whose values are one UTF-8
buffer with offsets.  These functions hash every word of many texts with a
few numpy passes over that buffer instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLANKS = np.zeros(256, dtype=bool)
_BLANKS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def byte_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``slice_bytes``, so that
    temporary arrays stay small whatever the batch holds.  Yields the first
    row's index, the run's bytes and its rows' offsets in them; a NULL has no
    bytes.  A longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64, at least ``n``."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_RADIX, _RADIX_INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if n > 4 * SLICE_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``, by prefix sums of a
    polynomial hash."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a run of texts start and end: the longest stretches of
    bytes ``inside`` a word that do not cross from one text into the next."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(inside)]
    begins[edges] = inside[edges]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    ends_here[before] = inside[before]
    return np.flatnonzero(begins), np.flatnonzero(ends_here) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and each text's first word in
    them.  Words are the runs of bytes other than ASCII white space; A-Z
    count as a-z."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_ranges(~_BLANKS[data], offsets)
    return segment_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words``
    consecutive words.  A text of fewer words has one, its whole sequence; a
    text without words, or NULL, has none."""
    weights = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in byte_slices(column):
        hashes, firsts = word_hashes(data, offsets)
        runs = len(hashes) - words + 1
        if runs > 0:
            sums = np.zeros(runs, dtype=np.uint64)
            for k in range(words):
                sums += hashes[k:k + runs] * weights[k]
            sums = mixed(sums)
        for first, last in zip(firsts[:-1], firsts[1:]):
            n = last - first
            if n >= words:
                yield np.unique(sums[first:last - words + 1])
            elif n:
                yield mixed(np.array([(hashes[first:last] * weights[:n]).sum() + np.uint64(n)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)

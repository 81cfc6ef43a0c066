"""Words and word shingles of whole texts as 64-bit hashes, read straight from Arrow buffers.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z lower-cased. All
functions see a null text as an empty one. Work goes through the text in slices of bounded size, so
memory does not grow with the length of a text beyond a few bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_random = np.random.default_rng(20_240_601)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
EXACT_CODES = _CODES.copy()
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, 2 * SLICE_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 2 * SLICE_BYTES)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``column`` each (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the place where each row begins (one more than rows)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(places, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_places(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word in ``data``, and the number of words before each row."""
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = at[1:] > at[:-1]
    first, last = at[:-1][full], at[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, at)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of the bytes in each span; the spans are in order, apart and not empty."""
    out = np.empty(len(start), np.uint64)
    k = 0
    while k < len(start):
        a = start[k]
        stop = max(k + 1, int(np.searchsorted(end, a + SLICE_BYTES, "right")))
        n = int(end[stop - 1] - a)
        powers, inverse = (_POWERS, _INVERSE) if n < len(_POWERS) else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[a : a + n]] * powers[:n], out=sums[1:])
        b = start[k:stop] - a
        out[k:stop] = (sums[end[k:stop] - a] - sums[b]) * inverse[b]
        k = stop
    return mixed(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every row, and the number of words before each row."""
    data, at = text_bytes(column)
    start, end, first = word_places(data, at)
    return span_hashes(data, start, end), first


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each word, from the number of words before each row."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; fewer words, but at least one, count as one run."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for j in range(size):
        h = (h + words[j : j + n]) * _PLACES[j]
    return mixed(h)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words (not more than there are), in a time that does not depend on ``size``."""
    n = len(words)
    powers, inverse = (_POWERS, _INVERSE) if n <= len(_POWERS) else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * inverse[: n - size + 1])

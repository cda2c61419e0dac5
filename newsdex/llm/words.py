"""Vectorised word hashing over Arrow string columns.

Words are the maximal runs of bytes outside a set of separator bytes, with A-Z read as
a-z. A word becomes a 64-bit polynomial hash of its bytes, so that sets and sequences of
words can be handled as numpy arrays without making a Python string for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# Everything but ASCII letters and digits and the bytes of non-ASCII characters.
NOT_ALPHANUMERIC = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE = 5


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the base and of its inverse, grown when a slice needs more."""

    up = _powers(BASE, SLICE_BYTES + 1)
    down = _powers(INVERSE, SLICE_BYTES + 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return _powers(BASE, n), _powers(INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a string or binary column, without a copy."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def _slices(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray):
    """Cut the bytes into slices of bounded size that never cut a word."""
    lo, end = int(offsets[0]), int(offsets[-1])
    while lo < end:
        size = SLICE_BYTES
        while True:
            hi = min(lo + size, end)
            if hi == end:
                break
            cut = int(offsets[np.searchsorted(offsets, hi, "right") - 1])
            gaps = np.flatnonzero(separator[data[lo:hi]])
            if len(gaps):
                cut = max(cut, lo + int(gaps[-1]) + 1)
            if cut > lo:
                hi = cut
                break
            size *= 2
        yield lo, hi
        lo = hi


def word_hashes(column: pa.Array, separator: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and where each row's words begin.

    Row ``i`` has the hashes ``[first[i], first[i + 1])``. Null and empty rows have none.
    """
    data, offsets = buffers(column)
    found, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _slices(data, offsets, separator):
        part = data[lo:hi]
        inside = ~separator[part]
        begin = np.empty(len(part) + 1, bool)
        begin[0] = begin[-1] = True
        np.logical_not(inside[:-1], out=begin[1:-1])
        rows = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi, "right")] - lo
        begin[rows] = True
        starts = np.flatnonzero(inside & begin[:-1])
        stop = begin[1:].copy()
        np.logical_or(stop[:-1], ~inside[1:], out=stop[:-1])
        ends = np.flatnonzero(inside & stop) + 1
        up, down = _Tables.upto(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * up[:len(part)],
                  out=total[1:])
        found.append(mix((total[ends] - total[starts]) * down[starts]))
        begins.append(starts + lo)
    begins = np.concatenate(begins)
    return np.concatenate(found), np.searchsorted(begins, offsets)


def window_hashes(words: np.ndarray, keep: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at the offsets ``keep`` after each position."""
    n = max(0, len(words) - keep[-1])
    out = np.zeros(n, np.uint64)
    factor = BASE
    for k in keep:
        out += words[k:k + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % (1 << 64)
    return mix(out)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its windows of ``size`` words.

    A row with fewer words has one: its whole sequence. A row without words has none.
    """
    words, first = word_hashes(column)
    windows = window_hashes(words, tuple(range(size)))
    out = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= size:
            out.append(np.unique(windows[lo:hi - size + 1]))
        elif hi > lo:
            short = window_hashes(words[lo:hi], tuple(range(hi - lo)))
            out.append(mix(short + np.uint64(hi - lo)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

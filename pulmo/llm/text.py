"""Numpy helpers over Arrow text columns: raw bytes, word hashes, mixing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SEED = np.random.default_rng(20240607)
# A random 64-bit value for each byte; A-Z share those of a-z, so hashes ignore ASCII case.
BYTE_VALUES = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
# The characters that part words: space and \t \n \v \f \r.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_POWERS = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept and extended by doubling."""
    known = _POWERS[base]
    while len(known) < n:
        known = np.concatenate([known, known * U64(pow(base, len(known), 2**64))])
    _POWERS[base] = known
    return known[:n]


def utf8(column: pa.Array):
    """Each text of an Arrow string column as an array of its UTF-8 bytes; null as none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for start, end, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), valid.tolist()):
        yield raw[start:end] if ok else raw[:0]


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of characters other than white space."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~SPACE[raw]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a text, A-Z taken as a-z."""
    start, end = word_bounds(raw)
    if not len(start):
        return np.zeros(0, U64)
    sums = np.zeros(len(raw) + 1, U64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(raw))[start])


def shingles(raw: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    each = word_hashes(raw)
    if not len(each):
        return each
    width = min(words, len(each))
    n = len(each) - width + 1
    total = np.full(n, width, U64)
    for i in range(width):
        total = total * U64(BASE) + each[i:i + n]
    return np.unique(mix(total))

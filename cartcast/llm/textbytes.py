"""Whole columns of text as flat NumPy arrays of bytes, words and hashes.

A task sees its texts as one byte buffer with row offsets, so hashing costs a
few vector operations per byte instead of Python work per word.  Hashes are
polynomials over the bytes modulo 2**64: with the prefix sums ``P`` of
``R[byte] * B**i``, the hash of any span is ``(P[end] - P[start]) * B**-start``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in runs of about this many bytes, which bounds memory; a
# single longer text makes a run of its own.
RUN_BYTES = 1 << 19

_rng = np.random.default_rng(20240607)
BYTE_VALUES = _rng.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# The same and all other ASCII signs that are neither letters nor digits.
IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def give_back_memory() -> None:
    """Return what Arrow and the C library keep for later use to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def lean(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same work on batches, but the task's Python worker, which Spark keeps for later tasks,
    is left small."""
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            give_back_memory()

    return run


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the n + 1 offsets of the rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[starts[0]:starts[-1]], starts - starts[0]


def runs(starts: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges holding at most ``limit`` bytes, or one long row."""
    lo, rows = 0, len(starts) - 1
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + limit, "right")) - 1)
        yield lo, min(hi, rows)
        lo = hi


# Powers kept for all texts; a single longer text gets its own, which are not kept.
_KEPT_POWERS = 20


def _new_powers(exponent: int, base: int) -> np.ndarray:
    """base**0 .. base**(2**exponent - 1) modulo 2**64."""
    out = np.ones(1, np.uint64)
    step = base
    for _ in range(exponent):
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % 2**64
    return out


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    return _new_powers(_KEPT_POWERS, base)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    base = pow(BASE, -1, 2**64) if inverse else BASE
    exponent = int(n).bit_length()
    return (_powers(base) if exponent <= _KEPT_POWERS else _new_powers(exponent, base))[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """P with P[i] the polynomial hash sum of the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the spans [begin, end)."""
    return mix((prefix[end] - prefix[begin]) * powers(len(prefix), inverse=True)[begin])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: np.ndarray, starts: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end offsets of all words, which the bytes ``between`` separate,
    and each row's first word (n + 1 positions); words never cross rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | row_start))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | row_start))
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each row's first word."""
    data = LOWER[data]
    begin, end, first = word_spans(data, starts, between)
    return span_hashes(prefix_hashes(data), begin, end), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and each row's first
    shingle.  A row of fewer words, but at least one, is one shingle."""
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    out_first = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(first[:-1] - out_first[:-1], counts) + np.arange(out_first[-1])
    length = np.repeat(np.minimum(n_words, size), counts)
    value = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        value = np.where(k < length, value * np.uint64(BASE) + padded[begin + k], value)
    return mix(value), out_first


def text_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, shingle hashes, first shingle of each row) in bounded runs."""
    data, starts = text_bytes(column)
    for lo, hi in runs(starts):
        own = starts[lo:hi + 1]
        words, first = word_hashes(data[own[0]:own[-1]], own - own[0])
        yield lo, hi, *shingle_hashes(words, first, size)


def ragged(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row i holds values[first[i]:first[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of the index ranges [start, start + length)."""
    begin = np.cumsum(lengths) - lengths
    return np.repeat(starts - begin, lengths) + np.arange(int(lengths.sum()))

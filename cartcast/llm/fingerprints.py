"""Short fingerprints of texts whose likeness estimates how much the texts share.

One-permutation MinHash: each five-word shingle is hashed once; its top bits
choose one of 512 bins, and a bin keeps its smallest hash.  Empty bins take the
value of a full bin that a random sequence, the same for all texts, reaches
first (optimal densification).  Four bits of every bin are stored, as one
hexadecimal digit, and the comparison corrects for digits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.textbytes import lean, mix, text_shingles

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
# Texts whose bins are held at a time.
ROWS = 1024
_NOTHING = np.uint64(2**64 - 1)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache(maxsize=4096)
def _donors(attempt: int) -> np.ndarray:
    """The bin from which each empty bin tries to copy at this attempt."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS * (attempt + 1)))
            >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def fingerprint_digits(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A row of digits per text, and whether the text has a word at all."""
    bins = np.full((len(column), BINS), _NOTHING)
    for lo, hi, hashes, first in text_shingles(column, size):
        owner = np.repeat(np.arange(hi - lo), np.diff(first)) * BINS
        flat = np.full((hi - lo) * BINS, _NOTHING)
        np.minimum.at(flat, owner + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes)
        bins[lo:hi] = flat.reshape(-1, BINS)
    full = bins != _NOTHING
    some = full.any(1)
    rows, at = np.nonzero(~full & some[:, None])
    attempt = 0
    while len(rows):
        donor = _donors(attempt)[at]
        found = full[rows, donor]
        bins[rows[found], at[found]] = bins[rows[found], donor[found]]
        rows, at = rows[~found], at[~found]
        attempt += 1
    return (mix(bins) & np.uint64(15)).astype(np.uint8), some


def _joined(digits: np.ndarray, some: np.ndarray) -> pa.Array:
    """Digits as strings; texts without a word have the empty string."""
    offsets = np.concatenate([[0], np.cumsum(some * BINS)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(some), pa.py_buffer(offsets), pa.py_buffer(_DIGITS[digits[some]].tobytes()))


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, from how many digits agree and how many do so by chance."""
    return np.clip(((one == other).mean(1) - 1 / 16) / (15 / 16), 0, 1)


def fingerprint(text: Column) -> Column:
    """512 hexadecimal digits; the empty string for null and for texts without a word.

    Equal texts have equal fingerprints, and so have texts that differ only in white space and
    in the case of A-Z.  A text of fewer than five words is one shingle."""
    @F.arrow_udf("string")
    def digits(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [pa.array([], pa.string())]
            for lo in range(0, len(column), ROWS):
                parts.append(_joined(*fingerprint_digits(column.slice(lo, ROWS))))
            yield pa.concat_arrays(parts)

    return digits(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprint columns.

    Two texts without words are alike (1), one of them and any other text are not (0)."""
    @F.arrow_udf("double")
    def compare(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in pairs:
            left, right = left.to_pylist(), right.to_pylist()
            result = np.array([float(a == b) for a, b in zip(left, right)])
            both = [i for i, (a, b) in enumerate(zip(left, right)) if a and b]
            a, b = (np.frombuffer("".join(side[i] for i in both).encode(), np.uint8).reshape(len(both), BINS)
                    for side in (left, right))
            result[both] = _shared(a, b) if both else 0
            yield pa.array(result)

    return compare(one, other)


def compare_texts(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a likeness column for each name in ``pairs``, of two fingerprint columns of ``df``."""
    return df.withColumns({name: likeness(F.col(a), F.col(b)) for name, (a, b) in pairs.items()})


def compare_new_texts(texts: dict[str, Column], pairs: dict[str, tuple[str, str]]) -> Column:
    """Fingerprint several texts of a row and compare them, in one pass over them.

    A struct with a fingerprint for each name in ``texts`` and a likeness for each name in
    ``pairs``, of two of those texts; values are those of ``fingerprint`` and ``likeness``."""
    names = list(texts)
    fields = [*(f"`{name}` string" for name in names), *(f"`{name}` double" for name in pairs)]

    @F.arrow_udf(", ".join(fields))
    @lean
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            parts = []
            for lo in range(0, max(1, len(columns[0])), ROWS):
                found = {name: fingerprint_digits(c.slice(lo, ROWS)) for name, c in zip(names, columns)}
                alike = []
                for a, b in pairs.values():
                    (one, some), (other, others) = found[a], found[b]
                    alike.append(pa.array(np.where(some & others, _shared(one, other), some == others)))
                parts.append(pa.StructArray.from_arrays([*(_joined(*own) for own in found.values()), *alike],
                                                        [*names, *pairs]))
            yield pa.concat_arrays(parts)

    return compare(*texts.values())

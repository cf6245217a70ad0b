"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are labelled toxic and the rest are a mixture, so the classifier
minimises the non-negative positive-unlabelled risk: the unlabelled texts stand
for all text, the share that toxic texts have in them (the class prior) is taken
off their loss, and the remainder is kept from falling below zero, which is
where such a fit would begin to memorise.  The fit uses bounded samples of
hashed word lists; all texts are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.textbytes import (IS_SIGN, LOWER, prefix_hashes, ragged, runs, span_hashes, text_bytes,
                                    word_spans)

FEATURE_BITS = 20
# Largest numbers of texts that a fit uses.
POSITIVE_SAMPLE = 10_000
UNLABELLED_SAMPLE = 20_000
# Words of a text are known by themselves and by their first bytes, which inflected forms share.
STEM_BYTES = 6
# A word or stem is a feature if at least this many sampled toxic texts hold it, and if it is
# at least so many times as frequent in toxic texts as in unlabelled ones.
LEAST_TEXTS = 5
LEAST_LIFT = 2.0


def text_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, hashed words and stems, first of each row), each once a row."""
    data, starts = text_bytes(column)
    for lo, hi in runs(starts):
        own = starts[lo:hi + 1]
        low = LOWER[data[own[0]:own[-1]]]
        begin, end, first = word_spans(low, own - own[0], IS_SIGN)
        prefix = prefix_hashes(low)
        owner = np.repeat(np.arange(hi - lo), np.diff(first))
        hashes = np.concatenate([span_hashes(prefix, begin, end),
                                 ~span_hashes(prefix, begin, np.minimum(end, begin + STEM_BYTES))])
        once = np.unique(np.tile(owner, 2) << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        yield lo, hi, once & ((1 << FEATURE_BITS) - 1), np.searchsorted(once >> FEATURE_BITS, np.arange(hi - lo + 1))


def word_list(text: Column) -> Column:
    """The distinct hashed words of each text, without signs and the case of A-Z."""
    @F.arrow_udf("array<int>")
    def words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [ragged(found, first, pa.int32()) for _, _, found, first in text_words(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return words(text)


@dataclass
class ToxicityModel:
    """One weight per hashed word, and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, column: pa.Array) -> np.ndarray:
        out = np.zeros(len(column))
        for lo, hi, words, first in text_words(column):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[words], dtype=np.float64)])
            out[lo:hi] = sums[first[1:]] - sums[first[:-1]]
        return 1 / (1 + np.exp(-np.clip(out + self.constant, -30, 30)))


def fit_risk(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
             steps: int = 300, rate: float = 0.05, penalty: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model with Adam."""
    seen = np.bincount(np.concatenate(positive), minlength=1 << FEATURE_BITS)
    everywhere = np.bincount(np.concatenate(unlabelled), minlength=1 << FEATURE_BITS)
    features = np.flatnonzero((seen >= min(LEAST_TEXTS, max(1, len(positive) // 10)))
                              & (seen * len(unlabelled) >= LEAST_LIFT * everywhere * len(positive)))
    place = np.full(1 << FEATURE_BITS, -1)
    place[features] = np.arange(len(features))

    def entries(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        column = place[np.concatenate(texts)]
        return row[column >= 0], column[column >= 0]

    (p_row, p_col), (u_row, u_col) = entries(positive), entries(unlabelled)
    n_p, n_u, k = len(positive), len(unlabelled), len(features)
    w, constant = np.zeros(k), 0.0
    first, second = np.zeros(k + 1), np.zeros(k + 1)

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    for step in range(1, steps + 1):
        p = sigmoid(np.bincount(p_row, w[p_col], n_p) + constant)
        u = sigmoid(np.bincount(u_row, w[u_col], n_u) + constant)
        # Logistic losses: -log(p) as toxic, -log(1 - p) as clean.
        clean_risk = -np.log1p(-u).mean() + prior * np.log1p(-p).mean()
        as_clean_u, as_clean_p = u / n_u, -prior * p / n_p
        if clean_risk >= 0:
            to_u, to_p = as_clean_u, as_clean_p - prior * (1 - p) / n_p
        else:  # step back from the negative part
            to_u, to_p = -as_clean_u, -as_clean_p
        gradient = np.append(np.bincount(u_col, to_u[u_row], k) + np.bincount(p_col, to_p[p_row], k) + penalty * w,
                             to_u.sum() + to_p.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        w, constant = w - move[:-1], constant - move[-1]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[features] = w
    return ToxicityModel(weights, float(constant))


def learn_toxicity(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> ToxicityModel:
    """Fit on the rows of ``labels`` marked 1 and on unlabelled ``documents``.

    The class prior is the share of 1 among all labels given.  At most POSITIVE_SAMPLE and
    UNLABELLED_SAMPLE texts, chosen by a hash of the key, are used.  Without a toxic example every
    text scores near 0."""
    labelled = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    total, toxic = labelled.agg(F.count(F.lit(1)), F.count(F.when(F.col(label) == 1, 1))).first()
    if not toxic:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -30.0)
    order = F.xxhash64(F.lit("sample"), key)
    positive = labelled.where(F.col(label) == 1).select(key).distinct().orderBy(order).limit(POSITIVE_SAMPLE)
    unlabelled = documents.where(F.col(key).isNotNull()).select(key).orderBy(order).limit(UNLABELLED_SAMPLE)
    chosen = positive.withColumn("toxic", F.lit(True)).unionByName(unlabelled.withColumn("toxic", F.lit(False)))
    # Both samples are bounded, so every task can hold their keys.
    rows = documents.select(key, text).join(F.broadcast(chosen), key)
    found = rows.select("toxic", word_list(F.col(text)).alias("words")).toArrow()
    texts = [np.asarray(w, np.int64) for w in found.column("words").combine_chunks().to_numpy(zero_copy_only=False)]
    is_toxic = found.column("toxic").to_pylist()
    positive_texts = [t for t, yes in zip(texts, is_toxic) if yes]
    unlabelled_texts = [t for t, yes in zip(texts, is_toxic) if not yes]
    if not positive_texts or not unlabelled_texts:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -30.0)
    return fit_risk(positive_texts, unlabelled_texts, toxic / total)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1, higher for toxic texts; null and empty texts get the model's constant."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(model.score(column))

    return score(text)

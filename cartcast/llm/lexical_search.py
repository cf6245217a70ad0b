"""Ranked full-text search of many queries at once over a whole corpus.

One pass over the texts writes segments: posting lists of the queries' terms for
some thousand documents each, small beside the texts.  Corpus counts come from
them, and every task then ranks the segments it reads on its own; only each
task's best documents meet.

Within a segment a query's short lists are summed term at a time into one list of
accumulators.  That list then counts as one more iterator, bounded by its largest
sum, while the long lists are read document at a time.  Lists whose bounds together
cannot reach the lowest kept score put no document forward; they are only searched
for the documents that others do, and skipped in between.  Documents are taken in
windows of neighbours, so that NumPy runs the inner loops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cartcast.llm.storage import freeze
from cartcast.llm.textbytes import IS_SIGN, ragged, runs, text_bytes, word_hashes

# Text of queries searched in one pass; more queries take more passes.
QUERY_CHARS = 1 << 20
# Postings of a segment, about, and documents looked at together.
SEGMENT_POSTINGS = 1 << 19
WINDOW = 2048
# Lists are short while they hold less than one in so many of a segment's documents, all together.
SHORT_SHARE = 8

_SEGMENT = ("docs array<bigint>, words array<bigint>, term array<int>, df array<int>, doc array<int>, tf array<int>, "
            "n_docs bigint, n_words bigint")


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms, and each text's first: runs of letters, digits and signs outside ASCII, A-Z lower-cased."""
    data, starts = text_bytes(texts)
    return word_hashes(data, starts, IS_SIGN)


class SegmentWriter:
    """Gathers postings of the terms in ``vocabulary`` (ascending hashes) into segments."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        self.parts: list[tuple] = []
        self.rows = self.postings = self.n_docs = self.n_words = 0

    def add(self, keys: pa.Array, texts: pa.Array) -> None:
        words, first = text_terms(texts)
        size = np.diff(first)
        self.n_docs += int((size > 0).sum())
        self.n_words += len(words)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        pair, tf = np.unique(np.repeat(np.arange(len(size)), size)[known] * len(self.vocabulary) + at[known],
                             return_counts=True)
        doc, term = np.divmod(pair, len(self.vocabulary))
        some, doc = np.unique(doc, return_inverse=True)
        self.parts.append((keys.take(pa.array(some)), size[some], term, doc + self.rows, tf))
        self.rows += len(some)
        self.postings += len(pair)

    def segment(self) -> pa.RecordBatch:
        """All documents added since the last segment, as one row."""
        size, term, doc, tf = (np.concatenate([p[k] for p in self.parts] or [np.zeros(0, np.int64)]) for k in range(1, 5))
        order = np.argsort(term, kind="stable")
        terms, df = np.unique(term, return_counts=True)
        keys = pa.concat_arrays([p[0] for p in self.parts] or [pa.array([], pa.int64())])
        lists = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                 *(ragged(values, np.array([0, len(values)]), kind) for values, kind in (
                     (size, pa.int64()), (terms, pa.int32()), (df, pa.int32()), (doc[order], pa.int32()), (tf[order], pa.int32()))),
                 pa.array([self.n_docs], pa.int64()), pa.array([self.n_words], pa.int64())]
        self._clear()
        return pa.RecordBatch.from_arrays(lists, ["docs", "words", "term", "df", "doc", "tf", "n_docs", "n_words"])


def write_segments(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Posting lists of the given terms for all rows of (key, text), written once."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = SegmentWriter(vocabulary)
        for batch in batches:
            _, starts = text_bytes(batch.column("text"))
            for lo, hi in runs(starts):
                writer.add(batch.column("key").slice(lo, hi - lo), batch.column("text").slice(lo, hi - lo))
                if writer.postings >= SEGMENT_POSTINGS:
                    yield writer.segment()
        yield writer.segment()

    return freeze(docs.mapInArrow(gather, _SEGMENT))


class Best:
    """The highest-scoring documents of one query so far; equal scores by ascending key, null last."""

    def __init__(self, top: int):
        self.top = top
        self.scores = np.zeros(0, np.int64)
        self.keys = pa.array([], pa.int64())
        self.least = 1  # scores below this cannot enter

    def add(self, scores: np.ndarray, keys: pa.Array) -> None:
        scores, keys = np.concatenate([self.scores, scores]), pa.concat_arrays([self.keys, keys])
        number = keys.fill_null(0).to_numpy()
        order = np.lexsort((number, keys.is_null().to_numpy(zero_copy_only=False), -scores))[:self.top]
        self.scores, self.keys = scores[order], keys.take(pa.array(order))
        if len(order) == self.top:
            self.least = max(1, int(self.scores[-1]))


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Replace the shortest lists by one that holds their sums, term at a time."""
    lists = sorted(lists, key=lambda own: len(own[0]))
    total = np.cumsum([len(own[0]) for own in lists])
    short = int(np.searchsorted(total, n_docs // SHORT_SHARE, "right"))
    if short < 2:
        return lists
    sums = np.zeros(n_docs, np.int64)
    for docs, scores in lists[:short]:
        sums[docs] += scores
    some = np.flatnonzero(sums)
    return [(some, sums[some]), *lists[short:]]


def rank_segment(lists: list[tuple[np.ndarray, np.ndarray]], keys: pa.Array, best: Best) -> None:
    """Add a segment's documents to ``best``; a list holds ascending documents and their scores for one term."""
    lists = [own for own in accumulate(lists, len(keys)) if len(own[0])]
    bounds = np.array([int(own[1].max()) for own in lists], np.int64)
    order = np.argsort(bounds)
    lists, reach = [lists[i] for i in order], np.cumsum(bounds[order])  # reach[i]: most that lists 0..i can give
    for lo in range(0, len(keys), WINDOW):
        passive = int(np.searchsorted(reach, best.least))  # these lists alone stay below the least kept score
        if passive == len(lists):
            return
        hi = min(lo + WINDOW, len(keys))
        sums = np.zeros(hi - lo, np.int64)
        for docs, scores in lists[passive:]:
            a, b = np.searchsorted(docs, (lo, hi))
            sums[docs[a:b] - lo] += scores[a:b]
        found = np.flatnonzero(sums)
        sums = sums[found]
        for i in range(passive - 1, -1, -1):
            stay = sums + reach[i] >= best.least
            found, sums = found[stay], sums[stay]
            if not len(found):
                break
            docs, scores = lists[i]
            at = np.minimum(np.searchsorted(docs, found + lo), len(docs) - 1)
            sums = sums + np.where(docs[at] == found + lo, scores[at], 0)
        stay = sums >= best.least
        if stay.any():
            best.add(sums[stay], keys.take(pa.array(found[stay] + lo)))


def _rank(segments: DataFrame, queries: list[np.ndarray], n_terms: int, top: int) -> DataFrame:
    """(query, key, score) of each task's best documents; ``queries`` holds each query's term numbers."""
    size = segments.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = size[0] or 0, size[1] or 0
    weight = np.zeros(n_terms, np.int64)
    pairs = segments.select(F.explode(F.arrays_zip("term", "df")).alias("p")).groupBy("p.term").agg(F.sum("p.df").alias("df"))
    for term, df in pairs.collect():  # one row for each term of these queries
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for batch in batches:
            for row in range(len(batch)):
                keys, words, term, df, doc, tf = (batch.column(name)[row].values for name in
                                                  ("docs", "words", "term", "df", "doc", "tf"))
                if not len(keys):
                    continue
                words, term, df, doc, tf = (x.to_numpy().astype(np.int64) for x in (words, term, df, doc, tf))
                length = 50 + 50 * words * n_docs // n_words
                scores = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc]) * np.repeat(weight[term], df)
                first = np.concatenate([[0], np.cumsum(df)])
                place = np.full(n_terms, -1)
                place[term] = np.arange(len(term))
                for own, kept in zip(queries, best):
                    at = place[own]
                    rank_segment([(doc[first[i]:first[i + 1]], scores[first[i]:first[i + 1]]) for i in at[at >= 0]], keys, kept)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.scores) for b in best])),
             pa.concat_arrays([pa.array([], pa.int64()), *(b.keys for b in best)]),
             pa.array(np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best)]))], ["query", "key", "score"])

    return segments.mapInArrow(rank, "query bigint, key bigint, score bigint")


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries in groups of bounded text, one group at a time on the driver."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        chars += len(row["text"] or "") + 1
        if chars >= QUERY_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search(docs: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str,
           top: int = 50) -> DataFrame:
    """The ``top`` documents of each query: its key, ``rank`` (from 1), the document's key and ``score``.

    Scores are BM25-like sums over a query's distinct terms in 64-bit integers, so they do not
    depend on the order of work.  Only documents that score above 0 are listed.  Equal scores go
    by ascending key, null keys last.  A null text has no terms; a query without terms finds
    nothing.  Repeated rows of either table each count.  Both keys are integers; other columns
    are ignored, whatever their names.
    """
    source = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    asked = queries.select(queries[query_key].cast("long").alias("key"), queries[query_text].cast("string").alias("text"))
    spark, found = docs.sparkSession, []
    for block in _blocks(asked):
        hashes, first = text_terms(pa.array([row["text"] for row in block], pa.string()))
        vocabulary = np.unique(hashes)
        if not len(vocabulary):
            continue
        terms = np.searchsorted(vocabulary, hashes)
        own = [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:])]
        ranked = _rank(write_segments(source, vocabulary), own, len(vocabulary), top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        names = spark.createDataFrame([(i, row["key"]) for i, row in enumerate(block)], "query bigint, name bigint")
        found.append(ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                     .join(F.broadcast(names), "query").select(F.col("name").alias(query_key), "rank",
                                                               F.col("key").alias(key), "score"))
    if not found:
        return spark.createDataFrame([], f"`{query_key}` bigint, rank int, `{key}` bigint, score bigint")
    return reduce(DataFrame.unionByName, found)

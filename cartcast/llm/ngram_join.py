"""Link documents whose word n-grams overlap (Jaccard similarity), exactly.

Prefix filtering: the n-grams of a document are ordered from rare to frequent,
and two documents as similar as asked for share one among their first few.
Documents meet on these; lengths, positions and the spread of the rest of the
n-grams rule out most pairs, and what is left is compared in full, once a pair.

Documents with equal n-gram sets count as one.  In a group that shares an
n-gram, each is first compared with its neighbours in size; after that only pairs
that are not yet connected are looked at, so a group of near copies costs about in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.textbytes import lean, mix, ragged, text_shingles
from cartcast.llm.storage import freeze

# N-gram frequencies are counted in a table of this many cells, whatever the corpus.  N-grams
# that share a cell look more frequent than they are, which changes speed, not results.
FREQUENCY_BITS = 20
# So are the sets to be compared: a false hit only moves a set that is not needed.
FILTER_BITS = 22
# The suffix filter knows, for this many classes of n-grams, whether a set has an odd number of them.
CLASSES = 256
# Members of a group that each member is compared with at first.
NEIGHBOURS = 8


@dataclass(frozen=True)
class Similarity:
    """Shared n-grams over all n-grams of two documents, at least ``percent`` / 100."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """How many of a document's rarest n-grams hold one that any similar document shares."""
        return size - -(-self.percent * size // 100) + 1

    def least_shared(self, a: Column, b: Column) -> Column:
        """Shared n-grams (times 100 + percent) that sets of these sizes need."""
        return (a + b) * self.percent


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple]:
    """Runs of (keys, owner, distinct n-grams by owner and hash, first of each owner, set ids)."""
    for batch in batches:
        for lo, hi, hashes, first in text_shingles(batch.column("text"), words):
            owner = np.repeat(np.arange(hi - lo), np.diff(first))
            order = np.lexsort((hashes, owner))
            owner, hashes = owner[order], hashes[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
            owner, hashes = owner[new], hashes[new]
            first = np.searchsorted(owner, np.arange(hi - lo + 1))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
            ids = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
            yield batch.column("key").slice(lo, hi - lo), owner, hashes, first, ids


def _count_table(df: DataFrame, count, cells: int) -> np.ndarray:
    """Add up tables of ``cells`` counts that each task makes of its rows.

    Tables are dealt out in parts and summed by part, so their fixed size is all that
    one task or the driver holds."""
    parts = 64

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(cells, np.int32)
        for hashes in count(batches):
            table += np.bincount((hashes >> np.uint64(64 - cells.bit_length() + 1)).astype(np.int64),
                                 minlength=cells).astype(np.int32)
        if table.any():
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()),
                                              "counts": pa.array([p.tobytes() for p in np.split(table, parts)], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int32)
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()),
                                              "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = df.mapInArrow(lean(counted), schema).repartition("part").mapInArrow(lean(added), schema).collect()
    table = np.zeros((parts, cells // parts), np.int32)
    for row in rows:
        table[row["part"]] = np.frombuffer(row["counts"], np.int32)
    return table.ravel()


class NgramJoin:
    """The join over one table of documents."""

    def __init__(self, df: DataFrame, key: str, text: str, similarity: Similarity):
        self.similarity = similarity
        self.texts = df.select(df[key].cast("long").alias("key"), df[text].alias("text"))
        words = similarity.words

        def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, owner, hashes, first, ids in _sets(batches, words):
                classes = np.bincount(owner * CLASSES + (hashes % np.uint64(CLASSES)).astype(np.int64),
                                      minlength=len(keys) * CLASSES)
                odd = np.packbits((classes & 1).astype(bool)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.diff(first)), pa.array(ids.view(np.int64)),
                     ragged(odd, np.arange(len(keys) + 1) * (CLASSES // 64), pa.int64())], ["key", "n", "id", "odd"])

        self.documents = freeze(self.texts.mapInArrow(lean(described), "key bigint, n bigint, id bigint, odd array<bigint>"))
        self.sets = self.documents.where("n > 0").groupBy("id").agg(
            F.min("key").alias("key"), F.first("n").alias("n"), F.first("odd").alias("odd"))

    def _shared_prefixes(self) -> DataFrame:
        """(ngram, id, n, at, seat, near) of sets that share an n-gram of their prefixes."""
        words, prefix = self.similarity.words, self.similarity.prefix
        frequency = _count_table(self.texts, lambda batches: (s[2] for s in _sets(batches, words)), 1 << FREQUENCY_BITS)
        rarity = np.minimum(255, np.log2(frequency + 1) * 8).astype(np.uint8)  # steps of 9 %

        def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for _, owner, hashes, first, ids in _sets(batches, words):
                if len(seen) > 200_000:
                    seen.clear()
                size = np.diff(first)
                new = size > 0
                for i in np.flatnonzero(new):  # one of equal sets is enough
                    new[i] = (own := int(ids[i])) not in seen
                    seen.add(own)
                rank = rarity[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                order = np.lexsort((hashes, rank, owner))
                at = np.arange(len(owner)) - first[owner]
                keep = (at < prefix(size)[owner]) & new[owner]
                owner, at = owner[keep], at[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order[keep]].view(np.int64)), pa.array(ids[owner].view(np.int64)),
                     pa.array(size[owner].astype(np.int32)), pa.array(at.astype(np.int32))], ["ngram", "id", "n", "at"])

        def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Keep n-grams that two sets have, and find each row's neighbours; rows come by
            n-gram and size, and else in an order of the n-gram's own, so that near copies meet
            other partners at each n-gram they share.  The last row waits for the next batch."""
            rows, done = np.zeros((0, 5), np.int64), 0
            for batch in batches:
                new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns] + [np.zeros(len(batch), np.int64)], 1)
                rows = np.concatenate([rows, new])
                repeats = np.zeros(len(rows), bool)
                repeats[1:] = (rows[1:, :2] == rows[:-1, :2]).all(1)
                rows = rows[~repeats]
                yield neighbours(rows, done, len(rows) - 1)
                done = min(NEIGHBOURS, len(rows) - 1)
                rows = rows[-done - 1:]
            if len(rows):
                yield neighbours(rows, done, len(rows))

        def neighbours(rows: np.ndarray, begin: int, end: int) -> pa.RecordBatch:
            """Rows begin to end that share their n-gram, with the ids of possible partners just before."""
            ngram, ids, n, at, seat = rows.T  # seat: the row's number in its group
            opens = np.ones(len(rows), bool)
            opens[1:] = ngram[1:] != ngram[:-1]
            first = np.maximum.accumulate(np.where(opens, np.arange(len(rows)), 0))
            seat[:] = np.arange(len(rows)) - first + seat[first]
            mine = np.arange(begin, end)
            partner = mine[:, None] - np.arange(1, NEIGHBOURS + 1)
            near = (partner >= first[mine][:, None]) & possible(n[mine][:, None], at[mine][:, None], n[partner], at[partner])
            together = np.zeros(len(rows), bool)
            together[1:] = ~opens[1:]
            together[:-1] |= ~opens[1:]
            keep = together[mine] | (seat[mine] > 0)
            counts = np.concatenate([[0], np.cumsum(near[keep].sum(1))])
            return pa.RecordBatch.from_arrays(
                [pa.array(ngram[mine][keep]), pa.array(ids[mine][keep]), pa.array(n[mine][keep].astype(np.int32)),
                 pa.array(at[mine][keep].astype(np.int32)), pa.array(seat[mine][keep]),
                 ragged(ids[partner][keep][near[keep]], counts, pa.int64())], ["ngram", "id", "n", "at", "seat", "near"])

        percent = self.similarity.percent

        def possible(n: np.ndarray, at: np.ndarray, other_n: np.ndarray, other_at: np.ndarray) -> np.ndarray:
            """Length and positional filter, as _possible."""
            return ((np.minimum(n, other_n) * 100 >= np.maximum(n, other_n) * percent)
                    & (np.minimum(n - at, other_n - other_at) * (100 + percent) >= (n + other_n) * percent))

        rows = self.texts.mapInArrow(lean(prefixes), "ngram bigint, id bigint, n int, at int")
        return freeze(rows.repartition("ngram").sortWithinPartitions("ngram", "n", F.xxhash64("ngram", "id"), "id").mapInArrow(
            lean(shared), "ngram bigint, id bigint, n int, at int, seat bigint, near array<bigint>"))

    def _possible(self, n: str, at: str, other_n: str, other_at: str) -> Column:
        """Length and positional filter at the first n-gram that two sets share."""
        percent = self.similarity.percent
        a, b = F.col(n), F.col(other_n)
        rest = F.least(a - F.col(at), b - F.col(other_at))
        return ((F.least(a, b) * 100 >= F.greatest(a, b) * percent)
                & (rest * (100 + percent) >= self.similarity.least_shared(a, b)))

    def _alike(self, n: str, odd: str, other_n: str, other_odd: str) -> Column:
        """Suffix filter: each class that is odd in one set only holds an n-gram that the other lacks."""
        apart = sum((F.bit_count(F.col(odd)[i].bitwiseXOR(F.col(other_odd)[i])) for i in range(CLASSES // 64)), F.lit(0))
        a, b = F.col(n), F.col(other_n)
        return (a + b - apart) * (100 + self.similarity.percent) >= 2 * self.similarity.least_shared(a, b)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of set ids that are similar, each compared once."""
        facts = self.sets.select("id", "n", "odd")
        pairs = (pairs.distinct().join(facts.toDF("a", "n_a", "odd_a"), "a").join(facts.toDF("b", "n_b", "odd_b"), "b"))
        needed = self.similarity.least_shared(F.col("n_a"), F.col("n_b"))
        share = 100 + self.similarity.percent
        pairs = freeze(pairs.where(self._alike("n_a", "odd_a", "n_b", "odd_b")).select("a", "b", "n_a", "n_b"))
        wanted = pairs.select("a").union(pairs.select("b")).distinct()
        hits = _count_table(wanted, lambda batches: (mix(b.column(0).to_numpy().view(np.uint64)) for b in batches),
                            1 << FILTER_BITS)
        filled = np.packbits(hits > 0)
        words = self.similarity.words

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, owner, hashes, first, ids in _sets(batches, words):
                cell = (mix(ids) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                keep = np.flatnonzero((filled[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool) & (np.diff(first) > 0))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(keep)), pa.array(ids[keep].view(np.int64)),
                     ragged(hashes.view(np.int64), first, pa.int64()).take(pa.array(keep))], ["key", "id", "ngrams"])

        chosen = self.sets.select("id", "key").join(wanted.withColumnRenamed("a", "id"), "id", "left_semi")
        found = self.texts.mapInArrow(lean(sets), "key bigint, id bigint, ngrams array<bigint>")
        # Rows with one key, or with none, can repeat a set; any of them will do.
        same = (found["id"] == chosen["id"]) & found["key"].eqNullSafe(chosen["key"])
        found = found.join(chosen, same, "left_semi").dropDuplicates(["id"]).select("id", "ngrams")
        full = pairs.join(found.toDF("a", "of_a"), "a").join(found.toDF("b", "of_b"), "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return freeze(full.where(common * share >= needed).select("a", "b"))

    def links(self) -> DataFrame:
        """(a, b): links between set ids that connect all similar documents."""
        rows = self._shared_prefixes()
        near = rows.select("id", F.explode("near").alias("other"))
        links = self._verified(near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))
        rows = self._open_groups(rows, connected_components(links))
        other = rows.toDF(*(f"other_{c}" if c != "ngram" else c for c in rows.columns))
        # Two rows outside the largest component meet twice, and are taken once.
        rest = rows.where("outside").join(other, "ngram").where(
            (F.abs(F.col("seat") - F.col("other_seat")) > NEIGHBOURS) & (F.col("part") != F.col("other_part"))
            & (~F.col("other_outside") | (F.col("seat") < F.col("other_seat")))
            & self._possible("n", "at", "other_n", "other_at") & self._alike("n", "odd", "other_n", "other_odd"))
        rest = rest.select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id"))
        return links.union(self._verified(rest.select(F.col("id").alias("a"), F.col("other_id").alias("b"))))

    def _open_groups(self, rows: DataFrame, parts: DataFrame) -> DataFrame:
        """Rows of the n-grams whose sets are not all connected yet, with their component (part).

        Rows ``outside`` the largest component of their n-gram are those to compare with the
        others, so the members of a large component are never compared among themselves."""
        large = rows.where(F.col("seat") == NEIGHBOURS + 1).select("ngram")
        rows = (rows.drop("near").join(large, "ngram", "left_semi")
                .join(parts.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("part", F.coalesce("component", "id")).drop("component"))
        largest = (rows.groupBy("ngram", "part").count().groupBy("ngram")
                   .agg(F.max(F.struct("count", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts"))
                   .where("parts > 1").select("ngram", "largest"))
        rows = rows.join(largest, "ngram").join(self.sets.select("id", "odd"), "id")
        return freeze(rows.select("ngram", "id", "n", "at", "seat", "part", "odd", (F.col("part") != F.col("largest")).alias("outside")))


def similar_documents(df: DataFrame, key: str, text: str, similarity: Similarity = Similarity()) -> DataFrame:
    """(key, n_shingles, component_id): every document with the smallest key that links reach.

    Words are what white space separates, with A-Z lower-cased.  A text of fewer words than an
    n-gram is one n-gram as a whole; null texts and texts without words have none and are
    linked with nothing.  Documents with equal n-gram sets are linked.  Rows that repeat a key
    stay rows of their own; rows without a key can link others but have no smallest key.
    Other columns are ignored, and an empty table gives an empty result.
    """
    join = NgramJoin(df, key, text, similarity)
    parts = connected_components(join.links()).withColumnRenamed("node", "id")
    sets = join.sets.select("id", "key").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = sets.groupBy("component").agg(F.min("key").alias("component_id"))
    named = sets.join(smallest, "component").select("id", "component_id")
    linked = join.documents.join(named, "id", "left")
    return linked.select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))

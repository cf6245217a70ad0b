"""Find all pairs of near-identical embeddings with cover trees, exactly.

A cover tree nests vectors in balls whose radii halve from level to level.  Two
trees are traversed together: a pair of nodes is dropped as soon as the distance
of their centres shows that no vector of one can be near one of the other, and
counted as a whole when all must be.  Vectors are dealt into parts around pivots,
the top level of the trees.  Pairs of parts are dropped or counted as a whole in the
same way; of the others, cells of bounded size meet in tasks, each as one tree.  So the
vectors of a large tight group are counted without being compared with each other.
Tasks return link counts and enough links to connect each group, never all pairs
of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.storage import freeze

# Vectors of a cell, about; a cell is the unit that tasks compare.
CELL_ROWS = 4096
# Pivots at most; their pairs are all that the driver lists, however many cells there are.
PIVOTS = 256
# A node this small is compared vector by vector.
LEAF = 512
# Balls with fewer vectors are not worth a node of their own.
SMALL_BALL = 64
_SLACK = 1e-9
# Rounding of distances: bounds this close to the reach decide nothing.
_NEARLY = 1e-7


@dataclass
class Node:
    """A ball: the rows inside, its centre and radius, and the balls of half the radius that fill it."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]] if centre is None else centre
    away = distances(vectors[rows], centre[None])[:, 0]
    node = Node(rows, centre, float(away.max(initial=0)), [])
    if len(rows) <= LEAF or node.radius < _SLACK:
        return node
    left, apart = rows, []
    for _ in range(2 * len(rows) // LEAF):  # each ball of half the radius takes what it covers of the rest
        if not len(left):
            break
        centre = vectors[left[0]]
        inside = distances(vectors[left], centre[None])[:, 0] <= node.radius / 2
        if inside.sum() >= SMALL_BALL:
            node.children.append(cover_tree(vectors, left[inside], centre))
        else:
            apart.append(left[inside])
        left = left[~inside]
    scattered = np.concatenate([left, *apart])
    if node.children and len(scattered):
        centre = vectors[scattered[0]]
        node.children.append(Node(scattered, centre, float(distances(vectors[scattered], centre[None]).max()), []))
    return node


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of unit vectors."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b.T)))


def near_pairs(a: np.ndarray, b: np.ndarray, one: Node, other: Node,
               cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """(rows of a, rows of b, matrix of links) for all node pairs that hold links; without a
    matrix where every row of one is linked with every row of the other."""
    reach = np.sqrt(2 - 2 * cosine)
    stack = [(one, other)]
    while stack:
        x, y = stack.pop()
        apart = float(distances(x.centre[None], y.centre[None])[0, 0])
        if apart - x.radius - y.radius > reach + _NEARLY:
            continue
        if apart + x.radius + y.radius <= reach - _NEARLY:
            yield x.rows, y.rows, None
            continue
        if not x.children and not y.children:
            for lo in range(0, len(x.rows), LEAF):
                linked = a[x.rows[lo:lo + LEAF]] @ b[y.rows].T >= cosine
                if linked.any():
                    yield x.rows[lo:lo + LEAF], y.rows, linked
        elif x.children and (not y.children or x.radius >= y.radius):
            stack += [(child, y) for child in x.children]
        else:
            stack += [(x, child) for child in y.children]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(column.to_pylist()), "<f8")
    return values.reshape(len(column), -1)


def compare_cells(table: pa.Table, cosine: float) -> pa.Table:
    """Links between two cells (sides 1 and 2) or inside one (side 0): per vector their number
    and one partner through which the vectors of a group hang together."""
    side = table.column("side").to_numpy()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    vectors = _matrix(table.column("unit"))
    first, second = np.flatnonzero(side < 2), np.flatnonzero(side == 2)
    inside = (side == 0).any()
    second = first if inside else second
    if not len(first) or not len(second):
        return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "partner": pa.array([], pa.int64())})
    a, b = vectors[first], vectors[second]
    tree = cover_tree(a)
    count = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for rows, others, linked in near_pairs(a, b, tree, tree if inside else cover_tree(b), cosine):
        rows, others = first[rows], second[others]
        if linked is None:
            count[rows] += copies[others].sum()
            if not inside:
                count[others] += copies[rows].sum()
            for x in np.concatenate([rows, others]):
                root[top(x)] = top(others[0])
            continue
        count[rows] += linked @ copies[others]
        if not inside:
            count[others] += copies[rows] @ linked
        # Rows hang on their first partner; then each partner needs one of its rows.
        for x in np.flatnonzero(linked.any(1)):
            root[top(rows[x])] = top(others[linked[x].argmax()])
        names = np.array([top(x) for x in rows])
        for name in np.unique(names[linked.any(1)]):
            for y in np.flatnonzero(linked[names == name].any(0)):
                root[top(others[y])] = top(int(name))
    hit = np.flatnonzero(count)
    return pa.table({"id": ids[hit], "links": count[hit], "partner": ids[[top(x) for x in hit]] if len(hit) else pa.array([], pa.int64())})


def link_embeddings(df: DataFrame, key: str, vector: str, cosine: float = 0.95) -> DataFrame:
    """(key, n_links, component_id, kept): near-duplicate groups of all vectors.

    Two vectors are linked when their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other rows linked with a row, ``component_id`` is the smallest key that
    links reach, and ``kept`` marks the row that has it.  Null and zero vectors, and those with null or
    non-finite parts, link with nothing, as do vectors of different lengths.  Equal vectors
    are compared once and count as often as they occur.  Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = df.select(df[key].cast("long").alias("key"), df[vector].alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch.column("vector").to_pylist():
                v = np.array(values if values and None not in values else [np.nan], np.float64)
                largest = np.abs(v).max()
                v = v / largest if 0 < largest < np.inf else v * np.nan  # no overflow when squaring
                units.append(None if np.isnan(v).any() else (v / np.linalg.norm(v)).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(units, pa.binary())], ["key", "unit"])

    units = freeze(rows.mapInArrow(scaled, "key bigint, unit binary"))
    distinct = units.where("unit IS NOT NULL").groupBy("unit").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = freeze(distinct.withColumn("id", F.monotonically_increasing_id()).withColumn("length", F.length("unit")))
    links = freeze(_compared(distinct, cosine))
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("unit", F.coalesce("links", "copies").alias("links"), "component_id")
    out = units.join(named, "unit", "left")
    return out.select(F.col("key").alias(key), F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "key").alias("component_id"),
                      F.coalesce(F.coalesce("component_id", "key") == F.col("key"), F.lit(True)).alias("kept"))


@dataclass
class Part:
    """The distinct vectors around a pivot, or the core or the rest of them."""

    length: int
    pivot: int
    cores: list[bool]
    size: int
    copies: int
    first: int
    radius: float

    @property
    def cells(self) -> int:
        return self.size // CELL_ROWS + 1


def _compared(distinct: DataFrame, cosine: float) -> DataFrame:
    """(id, links, partner): deal vectors into parts around pivots, count pairs of parts that are linked
    as a whole, and compare the cells of those that can hold links."""
    n = distinct.count()
    pivots = [np.frombuffer(r["unit"], "<f8") for r in
              distinct.orderBy(F.xxhash64("unit")).limit(min(PIVOTS, n // CELL_ROWS + 1)).select("unit").collect()]
    reach = float(np.sqrt(2 - 2 * cosine))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, away = np.full(len(batch), -1, np.int64), np.full(len(batch), 2.0)
            units = [np.frombuffer(u, "<f8") for u in batch.column("unit").to_pylist()]
            for length in {len(u) for u in units}:
                own = [i for i, p in enumerate(pivots) if len(p) == length]
                if own:
                    mine = np.array([i for i, u in enumerate(units) if len(u) == length])
                    far = distances(np.array([units[i] for i in mine]), np.array([pivots[i] for i in own]))
                    pivot[mine], away[mine] = np.array(own)[far.argmin(1)], far.min(1)
            # Vectors this near to a pivot are all linked with each other.
            core = away <= reach / 2 - _NEARLY
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot), pa.array(away), pa.array(core)],
                                             [*batch.schema.names, "pivot", "away", "core"])

    rows = freeze(distinct.select("id", "copies", "unit", "length").mapInArrow(
        nearest, "id bigint, copies bigint, unit binary, length int, pivot bigint, away double, core boolean"))
    parts = _parts(rows)
    meet, whole = _part_pairs(parts, pivots, reach)
    spark = rows.sparkSession
    named = spark.createDataFrame([(p.length, p.pivot, core, number, p.cells) for number, p in enumerate(parts) for core in p.cores],
                                  "length int, pivot bigint, core boolean, part int, cells int")
    rows = rows.join(F.broadcast(named), ["length", "pivot", "core"]).select(
        "id", "copies", "unit", F.struct("part", F.pmod(F.xxhash64("id"), "cells").alias("cell")).alias("own"))

    # Every cell of a part meets every cell of the other; both sides name the pair alike.
    met = spark.createDataFrame([(x, y, parts[y].cells) for x, y in meet], "part int, other int, cells int")
    cells = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells").cast("long") - 1)).alias("cell")
    dealt = (rows.join(F.broadcast(met), F.col("own.part") == met["part"]).select("id", "copies", "unit", "own", "other", cells)
             .withColumn("other", F.struct(F.col("other").alias("part"), "cell")))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    dealt = dealt.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         side.alias("side"), "id", "copies", "unit")
    compared = dealt.groupBy("low", "high").applyInArrow(
        lambda t: compare_cells(t, cosine), "id bigint, links bigint, partner bigint")

    # Parts linked as a whole: every vector hangs on the first one of such a part, and these on each other.
    totals: dict[int, int] = {}
    for x, y in whole:
        totals[x] = totals.get(x, 0) + parts[y].copies
    partner = {x: parts[y].first for x, y in whole}
    counted = spark.createDataFrame([(x, total, partner[x]) for x, total in totals.items()], "part int, links bigint, partner bigint")
    counted = rows.join(F.broadcast(counted), F.col("own.part") == counted["part"]).select("id", "links", "partner")
    joined = spark.createDataFrame([(parts[x].first, 0, parts[y].first) for x, y in whole], "id bigint, links bigint, partner bigint")
    return compared.unionByName(counted).unionByName(joined)


def _parts(rows: DataFrame) -> list[Part]:
    """The vectors of each pivot; a core that fills a quarter of a cell is a part of its own."""
    found = rows.groupBy("length", "pivot", "core").agg(
        F.count(F.lit(1)).alias("size"), F.sum("copies").alias("copies"), F.min("id").alias("first"), F.max("away").alias("radius"))
    parts: dict[tuple, Part] = {}
    for r in found.collect():
        alone = r["core"] and 4 * r["size"] >= CELL_ROWS
        new = Part(r["length"], r["pivot"], [r["core"]], r["size"], r["copies"], r["first"], r["radius"])
        old = parts.get((r["length"], r["pivot"], alone))
        parts[r["length"], r["pivot"], alone] = new if old is None else Part(
            new.length, new.pivot, old.cores + new.cores, old.size + new.size, old.copies + new.copies,
            min(old.first, new.first), max(old.radius, new.radius))
    return list(parts.values())


def _part_pairs(parts: list[Part], pivots: list[np.ndarray], reach: float) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of parts, both ways round, whose vectors have to be compared, and those that are linked as a whole."""
    meet, whole = [], []
    by_length: dict[int, list[int]] = {}
    for number, part in enumerate(parts):
        by_length.setdefault(part.length, []).append(number)
    for numbers in by_length.values():
        radius = np.array([parts[i].radius for i in numbers])
        apart = np.zeros((len(numbers), len(numbers)))
        if parts[numbers[0]].pivot >= 0:  # else no pivot has this length, and all its vectors are one part
            centres = np.array([pivots[parts[i].pivot] for i in numbers])
            apart = distances(centres, centres)
        both = radius[:, None] + radius
        linked = apart + both <= reach - _NEARLY
        for pairs, chosen in ((whole, linked), (meet, ~linked & (apart - both <= reach + _NEARLY))):
            pairs += [(numbers[x], numbers[y]) for x, y in np.argwhere(chosen)]
    return meet, whole

"""Remove passages of three or more lines that stand earlier in the corpus.

Every three consecutive lines that are not blank are hashed as one window.  The
first occurrence of a window, by document key and line, stays; the lines that
any later occurrence covers go, so overlapping windows remove longer passages in
one piece.  Only hashes and line numbers are shuffled to find repeats; a window
that a third of all documents share is reduced inside the tasks first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.textbytes import IS_SPACE, lean, mix, prefix_hashes, runs, shingle_hashes, span_hashes, text_bytes
from cartcast.llm.storage import freeze

WINDOW_LINES = 3


def _windows(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Row, first line, last line and hash of every window of ``size`` non-blank lines."""
    feed = data == 10
    border = np.zeros(len(data) + 1, bool)
    border[starts] = True
    border[1:] |= feed
    begin = np.flatnonzero(border[:-1])
    end = np.append(begin, len(data))[1:]
    end = end - ((end > begin) & feed[end - 1])
    inked = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    full = inked[end] > inked[begin]
    row_first = np.searchsorted(begin, starts)
    owner = np.searchsorted(starts, begin, "right") - 1
    line = np.arange(len(begin)) - row_first[owner]
    begin, end, owner, line = begin[full], end[full], owner[full], line[full]
    hashes = span_hashes(prefix_hashes(data), begin, end)
    first = np.searchsorted(owner, np.arange(len(starts)))
    enough = np.diff(first) >= size
    found, found_first = shingle_hashes(hashes, first, size)
    counts = np.diff(found_first)
    keep = np.repeat(enough, counts)
    at = (np.repeat(first[:-1] - found_first[:-1], counts) + np.arange(len(found)))[keep]
    return owner[at], line[at], line[at + size - 1], mix(found[keep])


def repeated_lines(df: DataFrame, key: str, text: str, size: int = WINDOW_LINES) -> DataFrame:
    """(key, text_hash, lines): per text, the 0-based numbers of the lines that go."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            for lo, hi in runs(starts):
                own = starts[lo:hi + 1]
                row, first, last, hashes = _windows(data[own[0]:own[-1]], own - own[0], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + lo)), batch.column(1).take(pa.array(row + lo)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(hashes.view(np.int64))], ["key", "text_hash", "first", "last", "window"])

    source = df.select(df[key].cast("long").alias("key"), F.xxhash64(df[text]).alias("text_hash"), df[text].alias("text"))
    place = F.struct("key", "text_hash", "first")
    found = freeze(source.mapInArrow(
        lean(windows), "key bigint, text_hash bigint, first int, last int, window bigint").distinct())
    repeated = (found.groupBy("window").agg(F.min(place).alias("stays"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    later = found.join(repeated, "window").where(place != F.col("stays"))
    return (later.select("key", "text_hash", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("key", "text_hash").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(df: DataFrame, key: str, text: str, size: int = WINDOW_LINES) -> DataFrame:
    """Take repeated passages out of ``text`` and add ``n_lines`` and ``n_removed``.

    Lines end at line feeds and must agree byte by byte.  Blank lines count for no window, and
    go only inside a removed passage.  Texts of fewer than ``size`` full lines stay as
    they are, and null stays null with 0 lines.  Rows that agree in key and text are one
    occurrence and are treated alike; null keys come first.  Input columns named as the two new ones are
    replaced; an empty table stays empty.
    """
    removed = repeated_lines(df, key, text, size).toDF("of_key", "of_hash", "lines")
    kept = [c for c in df.columns if c.lower() not in ("n_lines", "n_removed")]
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in kept]).alias("row"), df[key].cast("long").alias("key"),
                     F.xxhash64(df[text]).alias("hash"))
    joined = rows.join(removed, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("hash") == F.col("of_hash")), "left")
    values = {c: F.col(f"row.`{c}`") for c in kept}
    whole = values[text]
    lines = F.split(whole, "\n", -1)
    rest = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("lines", i)), "\n")
    values[text] = F.when(F.col("lines").isNull(), whole).otherwise(rest)
    return joined.select(*[v.alias(c) for c, v in values.items()],
                         F.when(whole.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                         F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"))

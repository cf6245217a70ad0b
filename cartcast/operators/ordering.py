"""Consecutive positions and per-class ranks over a global order, without a
single-partition window.

A window with no ``partitionBy`` (or partitioned only by a two-valued label)
moves every row into one or two tasks.  Instead the rows are range-partitioned
by the sort key (``orderBy`` samples split points, so one heavy key value only
makes one partition larger), written to the shared checkpoint folder so that
partition membership is fixed, and numbered with ``monotonically_increasing_id``,
whose upper bits hold the partition index and lower bits the row number in
the partition.  Per-partition counts (one small row per partition) become
offsets that are joined back by partition index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.session import freeze

_ROW_BITS = 33


def _numbered(sorted_df: DataFrame) -> DataFrame:
    ids = F.col("_mid")
    numbered = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright(ids, _ROW_BITS),
        "_row": ids.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    }).drop("_mid")
    # Fix partition membership (and cut lineage when a checkpoint folder is set).
    return freeze(numbered)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position (BIGINT) in the given order, consecutive over all rows."""
    numbered = _numbered(df.orderBy(*order))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this table is bounded by the partition count
    # and a running sum over it in one task is cheap.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part", "left")
    position = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + F.lit(1)
    return out.withColumn(name, position.cast("bigint")).drop("_part", "_row", "_offset")


def with_class_rank(df: DataFrame, class_col: str, order: list[str], name: str = "class_rank") -> DataFrame:
    """Add a 0-based rank within each value of ``class_col`` in ``order``.

    Rows are range-partitioned by (class, order); the offset of a row is the
    number of same-class rows in earlier partitions minus the rows of smaller
    classes earlier in its own partition.
    """
    numbered = _numbered(df.orderBy(F.col(class_col), *[F.col(c) for c in order]))
    counts = numbered.groupBy("_part", class_col).agg(F.count(F.lit(1)).alias("_n"))
    same_class_before = Window.partitionBy(class_col).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    smaller_class_here = Window.partitionBy("_part").orderBy(class_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", class_col,
        (F.coalesce(F.sum("_n").over(same_class_before), F.lit(0))
         - F.coalesce(F.sum("_n").over(smaller_class_here), F.lit(0))).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), ["_part", class_col], "left")
    return (out.withColumn(name, (F.col("_offset") + F.col("_row")).cast("bigint"))
            .drop("_part", "_row", "_offset"))

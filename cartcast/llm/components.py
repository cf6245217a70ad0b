"""Connected components of a graph given as a table of links.

Each round, nodes whose hash is smaller than that of all their neighbours become
centres, and their neighbours are merged into them.  This shortens long chains by
a constant share a round and merges a star, whatever its size, in two rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.storage import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, which has the columns (a, b).

    ``component`` is one of the component's nodes.  Links can repeat, and links of a node with
    itself or with null are ignored.  Without links the result is empty."""
    edges = freeze(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("best"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        best = freeze(best.select("a", F.least(own, F.col("best"))["b"].alias("to")))
        centres = best.where("a = to").select(F.col("a").alias("to"))
        merged = freeze(best.where("a != to").join(centres, "to").select(F.col("a").alias("was"), F.col("to").alias("now")))

        def moved(df: DataFrame, column: str) -> DataFrame:
            return df.join(merged, df[column] == merged["was"], "left").withColumn(
                column, F.coalesce("now", column)).drop("was", "now")

        labels = moved(labels, "component")
        edges = moved(moved(edges, "a"), "b").where("a != b")
        edges = freeze(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels

"""Mix sources of text to target weights by systematic sampling.

Every row of a source is expected in the mix ``target / source size`` times.
These expected copies are summed up along the source, a random offset is added,
and a row is emitted once for each whole number that the running sum crosses.
The running sum is laid out over many small groups (rows of similar size, dealt
further by a hash), so a source that holds most rows is never in one task, and
each group hits its share almost exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.storage import freeze

WORD = r"[^\x20\x09-\x0D]+"
# Groups of a source: size classes (eight to a doubling) times this many hash parts.
HASH_PARTS = 64
# Random offsets drawn for a source, of which the one that comes nearest to the target is used.
OFFSETS = 16
# They are odd multiples of 2**-21, so running sums at whole rates stay exact.
_OFFSET_STEPS = 1 << 20


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, max_repeat: float) -> DataFrame:
    """Add ``target``: a share of all sizes by ``weight``, at most ``max_repeat`` times the
    source's ``source_size``.  What capped sources cannot take is shared again by weight until
    none is above its cap.  Only sums over the sources reach the driver, in a few passes."""
    cap = F.col("source_size") * F.lit(float(max_repeat))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(over, cap).otherwise(0.0)).alias("fixed"),
                          F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("free"),
                          F.count(F.when(over, 1)).alias("capped")).first()
        if row["capped"] == capped or not row["free"]:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))
        capped, level = row["capped"], (total - row["fixed"]) / row["free"]


def mix_sources(df: DataFrame, size: Column, source: str, weights: DataFrame,
                max_repeat: float = 3.0, seed: int = 0) -> DataFrame:
    """Decide how many copies of every row a mix of sources takes.

    Adds ``size``, ``source_size``, ``target`` (the source's) and ``copies`` (0 to
    ``max_repeat`` rounded up); input columns of these names are replaced.

    ``weights`` has the columns (source, weight), null standing for rows without a source.  A
    source without a weight gets nothing, and a null size counts as 0.  Equal rows are sampled
    one by one.  Reruns agree, however the rows are partitioned.  An empty table gives an
    empty result.
    """
    def keyed(column: Column) -> Column:  # null sources join and share tasks like any other
        return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))

    hashable = [df[f"`{c}`"] for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), keyed(df[source]).alias("key"),
                     F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                     F.xxhash64(F.lit(seed), *hashable).alias("tie"))
    rows = rows.withColumn("group", F.floor(F.log2(F.col("size") + 1) * 8) * HASH_PARTS
                           + F.pmod("tie", F.lit(HASH_PARTS)))
    counts = freeze(rows.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")))
    totals = counts.groupBy("key").agg(F.sum("size").alias("source_size"))
    given = weights.select(keyed(weights[source]).alias("key"), weights["weight"].cast("double").alias("weight"))
    targets = share_targets(freeze(totals.join(given, "key", "left").fillna(0.0, ["weight"])), max_repeat)
    earlier = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    groups = counts.select("key", "group", before.alias("before")).join(targets, "key")
    rank = F.row_number().over(Window.partitionBy("key", "group").orderBy("size", "tie"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    at = F.col("before") + F.col("rank")

    def copies(offset: Column) -> Column:
        return F.floor(at * rate + offset) - F.floor((at - 1) * rate + offset)

    def drawn(number: int) -> Column:
        return (F.pmod(F.xxhash64(F.lit(seed), F.lit(number), "key"), F.lit(_OFFSET_STEPS)) + 0.5) / _OFFSET_STEPS

    trial = rows.select("key", "group", "size", "tie").withColumn("rank", rank).join(groups, ["key", "group"])
    misses = trial.groupBy("key").agg(F.array(*[F.struct(
        F.abs(F.sum(copies(drawn(n)) * F.col("size")) - F.first("target")).alias("miss"),
        F.first(drawn(n)).alias("offset")) for n in range(OFFSETS)]).alias("tried"))
    offsets = misses.select("key", F.array_min("tried")["offset"].alias("offset"))
    placed = rows.withColumn("rank", rank).join(groups.join(freeze(offsets), "key"), ["key", "group"])
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
             "copies": copies(F.col("offset"))}
    return placed.select(*[F.col(f"row.`{c}`") for c in df.columns if c.lower() not in added],
                         *[column.alias(name) for name, column in added.items()])


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as it is taken."""
    return (mixed.where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy"))

"""Catalog items that listed users have never touched, ranked by what all users' actions tell.

Implicit-feedback matrix factorisation (``pyspark.ml``'s ALS) gives every user and item a short
vector.  The listed users are then compared with the items in blocks of bounded size: a task holds
the vectors of one block of users and one of items, leaves out the pairs found in the log, and
returns the best few items of each user, which are merged.  Items with long vectors come first; a
user skips the blocks whose vectors are too short to beat the items already found, so the result
is that of comparing every user with every item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.ordering import with_position
from cartcast.session import freeze

BLOCK = 8192  # users, and items, that one task compares
ROWS_AT_ONCE = 256  # users whose scores are held at a time
PAIRS_PER_PART = 5_000_000
MOST_TASKS = 2000
ROUNDING = 1e-4  # far more than scores of 32-bit vectors err, relative to the lengths
# Rank, penalty, confidence of a repeated action and passes of the factorisation.
SETTINGS = {"rank": 16, "regParam": 0.05, "alpha": 10.0, "maxIter": 10, "seed": 10}
BEST_SCHEMA = "user_id bigint, item_id bigint, score double"


def _numbered(pairs: DataFrame, key: str) -> DataFrame:
    """(key, number): consecutive numbers, since ALS takes 32-bit ids only."""
    return with_position(pairs.select(key).distinct(), [F.col(key)], "number").withColumn("number", F.col("number").cast("int"))


def best_of_block(users: pd.DataFrame, items: pd.DataFrame, seen: pd.DataFrame, top: int) -> Iterator[pd.DataFrame]:
    """Each user's ``top`` unseen items of one block, ties to the smaller id."""
    items, users = items.sort_values("item_id"), users.sort_values("user_id")
    ids, people = items["item_id"].to_numpy(), users["user_id"].to_numpy()
    weights, wants = np.stack(items["vector"].to_numpy()), np.stack(users["vector"].to_numpy())
    row, column = np.searchsorted(people, seen["user_id"]), np.searchsorted(ids, seen["item_id"])
    for start in range(0, len(people), ROWS_AT_ONCE):
        scores = (wants[start:start + ROWS_AT_ONCE] @ weights.T).astype("float64")
        own = (row >= start) & (row < start + ROWS_AT_ONCE)
        scores[row[own] - start, column[own]] = -np.inf
        limit = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(scores), -np.inf)
        at, item = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))
        found = pd.DataFrame({"user_id": people[start + at], "item_id": ids[item], "score": scores[at, item]})
        yield found.sort_values(["user_id", "score", "item_id"], ascending=[True, False, True]).groupby("user_id").head(top)


def recommend_new_items(cat_log: DataFrame, listed: DataFrame, top: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score) of the ``top`` items of ``cat_log`` that each listed user with a row
    in it has no row on; fewer if there are no more.  Counts enter by their logarithm, so an automated
    account's thousands of actions do not outweigh everybody else's."""
    spark = cat_log.sparkSession
    pairs = freeze(cat_log.groupBy("user_id", "item_id").agg(F.log2(F.count(F.lit(1)) + 1).cast("float").alias("interest")))
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank int, item_id bigint, score double")
    users, items = _numbered(pairs, "user_id"), _numbered(pairs, "item_id")
    numbered = pairs.join(users.withColumnRenamed("number", "user"), "user_id").join(items.withColumnRenamed("number", "item"), "item_id")
    parts = max(10, math.ceil(pairs.count() / PAIRS_PER_PART))
    model = ALS(userCol="user", itemCol="item", ratingCol="interest", implicitPrefs=True, numUserBlocks=parts,
                numItemBlocks=parts, **SETTINGS).fit(numbered)

    # Items by falling length of their vectors: no score exceeds the product of both lengths.
    offers = model.itemFactors.withColumnsRenamed({"id": "number", "features": "vector"}).join(items, "number")
    offers = with_position(offers.select("item_id", "vector", _length("vector").alias("length")), [F.desc("length"), F.col("item_id")])
    offers = freeze(offers.select("item_id", "vector", "length", F.floor((F.col("position") - 1) / BLOCK).alias("item_block")))
    lengths = offers.groupBy("item_block").agg(F.max("length").alias("longest"))

    wants = model.userFactors.withColumnsRenamed({"id": "number", "features": "vector"}).join(users, "number")
    wants = wants.join(listed.select("user_id"), "user_id", "left_semi").select("user_id", "vector", F.lit(0).alias("last_block"))
    seen = freeze(pairs.select("user_id", "item_id").join(listed.select("user_id"), "user_id", "left_semi")
                  .join(offers.select("item_id", "item_block"), "item_id"))
    first = freeze(_best_of_blocks(wants, offers, seen, 0, top))

    # A user goes on to the blocks whose longest vector can still reach the last of the best items so far.
    last = first.groupBy("user_id").agg(F.when(F.count(F.lit(1)) >= top, F.min("score")).alias("score"))
    reach = F.coalesce(F.try_divide("score", _length("vector")), F.lit(0.0)) * (1 - ROUNDING)
    blocks = lengths.agg(F.collect_list("longest").alias("longest"))  # one number for each block of items
    wants = (wants.join(last, "user_id", "left").crossJoin(F.broadcast(blocks))
             .select("user_id", "vector", (F.size(F.filter("longest", lambda x: x >= reach)) - 1).alias("last_block")))
    more = _best_of_blocks(wants.where("last_block > 0"), offers, seen, 1, top)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    return first.unionByName(more).withColumn("rank", rank).where(F.col("rank") <= top).select("user_id", "rank", "item_id", "score")


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _best_of_blocks(wants: DataFrame, offers: DataFrame, seen: DataFrame, first_block: int, top: int) -> DataFrame:
    """The best unseen items of each user in every item block from ``first_block`` to the user's ``last_block``."""
    placed = with_position(wants, [F.desc("last_block"), F.col("user_id")])
    placed = freeze(placed.withColumn("user_block", F.floor((F.col("position") - 1) / BLOCK)))
    blocks = F.sequence(F.lit(first_block).cast("bigint"), F.col("last_block").cast("bigint"))
    met = placed.groupBy("user_block").agg(F.max("last_block").alias("last_block")).select(
        "user_block", F.explode(blocks).alias("item_block"))
    none = F.lit(None).cast("bigint")
    people = placed.select("user_block", F.explode(blocks).alias("item_block"),
                           "user_id", none.alias("item_id"), "vector")
    goods = offers.join(met, "item_block").select("user_block", "item_block", none.alias("user_id"), "item_id", "vector")
    touched = (seen.join(placed.select("user_id", "user_block", "last_block"), "user_id")
               .where(F.col("item_block").between(F.lit(first_block), F.col("last_block")))
               .select("user_block", "item_block", "user_id", "item_id", F.lit(None).cast("array<float>").alias("vector")))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        no_user, no_item = rows["user_id"].isna(), rows["item_id"].isna()
        people, goods, touched = (rows[kind].astype({c: "int64" for c in ids}) for kind, ids in (
            (no_item, ["user_id"]), (no_user, ["item_id"]), (~no_user & ~no_item, ["user_id", "item_id"])))
        if people.empty or goods.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []}).astype({"user_id": "int64", "item_id": "int64"})
        return pd.concat(best_of_block(people, goods, touched, top))

    # Small blocks take long to compare, so they are dealt by number, not by size.
    rows = people.unionByName(goods).unionByName(touched).repartition(max(1, min(met.count(), MOST_TASKS)), "user_block", "item_block")
    return rows.groupBy("user_block", "item_block").applyInPandas(best, BEST_SCHEMA)

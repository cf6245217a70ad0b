"""How far a candidate's nearest offer lies from where the user was last seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.geohash import cell_centre, distance_km, known_place
from cartcast.operators.features import PAIR_KEYS

OFFERS_PER_BLOCK = 256


def last_seen(log: DataFrame, first_target: dt.date, last_target: dt.date) -> DataFrame:
    """(user_id, target_day, seen): the user's latest known place before each target day.

    ``log`` holds valid rows.  The latest event hour counts, then the latest arrival, then the
    smallest geohash.  Rows are combined by hour and place, then by day, before a user's days meet."""
    seen = (log.select("user_id", "event_time", "arrived_at", known_place(F.col("user_geohash")).alias("place"))
            .where(F.col("place").isNotNull()).groupBy("user_id", "event_time", "place").agg(F.max("arrived_at").alias("arrived_at")))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    newest_first = F.struct((start - F.col("event_time")).alias("hour"), (start - F.col("arrived_at")).alias("arrival"), "place")
    days = seen.groupBy("user_id", F.to_date("event_time").alias("day")).agg(F.min(newest_first)["place"].alias("place"))
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = days.select("user_id", cell_centre(F.col("place")).alias("seen"),
                        F.greatest(F.date_add("day", 1), F.lit(first_target)).alias("since"), F.least(next_day, F.lit(last_target)).alias("until")).where("since <= until")
    return spans.select("user_id", F.explode(F.sequence("since", "until")).alias("target_day"), "seen")


def offer_blocks(catalog: DataFrame) -> DataFrame:
    """(item_id, offers): the item's distinct known places, in blocks of about ``OFFERS_PER_BLOCK``."""
    places = catalog.select("item_id", known_place(F.col("item_geohash")).alias("place")).where(F.col("place").isNotNull()).distinct()
    blocks = places.groupBy("item_id").agg(F.ceil(F.count(F.lit(1)) / OFFERS_PER_BLOCK).alias("blocks"))
    dealt = places.join(blocks, "item_id").select("item_id", F.pmod(F.xxhash64("place"), F.col("blocks")).alias("block"),
                                                  cell_centre(F.col("place")).alias("offer"))
    return dealt.groupBy("item_id", "block").agg(F.collect_list("offer").alias("offers")).drop("block")


def offer_distance(candidates: DataFrame, log: DataFrame, catalog: DataFrame,
                   first_target: dt.date, last_target: dt.date) -> DataFrame:
    """Per candidate (``target_day``, user, item) the distance in km from the user's last known place to
    the item's nearest offer; null if either is unknown."""
    keys = ["target_day", *PAIR_KEYS]
    placed = (candidates.select(*keys).join(last_seen(log, first_target, last_target), ["user_id", "target_day"], "left")
              .join(offer_blocks(catalog), "item_id", "left"))
    nearest = F.array_min(F.transform("offers", lambda offer: distance_km(F.col("seen"), offer)))
    # Dealt by all keys before the minimum, or the pairs of a popular item would stay in one task.
    return (placed.select(*keys, nearest.alias("km")).repartition(*keys).groupBy(*keys).agg(F.min("km").alias("distance_km")))

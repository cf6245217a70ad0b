"""Counting actions per hour, per day and per user.

Counts are one hash aggregation each, with partial (map-side) aggregation
before the shuffle, so a heavy user or a popular item is combined locally
before it reaches a reducer.  A row with a null or unknown action code still
makes its group exist, with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.prepare import restrict_to_catalog

# Action codes of the log: 1 browse, 2 collect, 3 add to cart, 4 purchase.
ACTION_CODES = (1, 2, 3, 4)
PURCHASE_CODE = 4
COUNT_COLUMNS = tuple(f"type_{k}" for k in ACTION_CODES)


def type_count_aggs(codes=ACTION_CODES):
    """``type_k`` = number of rows with action code k (BIGINT)."""
    return [F.count_if(F.col("behavior_type") == F.lit(k)).alias(f"type_{k}") for k in codes]


def count_actions(events: DataFrame, keys) -> DataFrame:
    """One row per key with ``type_1..type_4``."""
    return events.groupBy(*keys).agg(*type_count_aggs())


def hourly_counts_all(cat_log: DataFrame) -> DataFrame:
    """Counts per (event hour, user, item) for every user."""
    return count_actions(cat_log, ["time", "user_id", "item_id"])


def daily_counts_all(cat_log: DataFrame) -> DataFrame:
    """Counts per (day, user, item) for every user, straight from the catalog log."""
    dated = cat_log.select("user_id", "item_id", "behavior_type",
                           F.to_date("time").alias("time_day"))
    return count_actions(dated, ["time_day", "user_id", "item_id"])


def hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Sum hourly counts to calendar days (days summed from hours equal days counted)."""
    return (hourly.groupBy(F.to_date("time").alias("time_day"), "user_id", "item_id")
            .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]))


def buyers(cat_log: DataFrame) -> DataFrame:
    """Users with at least one catalog purchase on any day, with that count.

    Filtering to purchases first means only a small share of the log is
    aggregated and shuffled.
    """
    return (cat_log.filter(F.col("behavior_type") == F.lit(PURCHASE_CODE))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases")))


def buyers_from_counts(counts: DataFrame) -> DataFrame:
    """Buyer ids from any count table that has ``type_4`` (already aggregated)."""
    return counts.filter(F.col("type_4") > 0).select("user_id")


def restrict_to_buyers(df: DataFrame, buyer_ids: DataFrame) -> DataFrame:
    """Keep rows of buyers.

    A left-semi join: AQE broadcasts the buyer list when its measured size is
    under the threshold and otherwise splits the heavy user's partition.
    """
    return df.join(buyer_ids.select("user_id"), "user_id", "left_semi").select(*df.columns)


def user_purchase_totals(cat_log: DataFrame) -> DataFrame:
    """Per user: purchases (code-4 rows, 0 if none) and actions (all rows)."""
    return (cat_log.groupBy("user_id")
            .agg(F.count_if(F.col("behavior_type") == F.lit(PURCHASE_CODE)).alias("purchases"),
                 F.count(F.lit(1)).alias("actions")))


def daily_action_totals(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per event day, for catalog items: rows, rows per code, distinct users and pairs.

    Distinct counts are computed from a (day, user, item) pre-aggregation, so
    each shuffle carries combined rows rather than raw actions, also the one
    that looks items up in the catalog.
    """
    per_pair = (events.select("user_id", "item_id", "behavior_type",
                              F.to_date("event_time").alias("time_day"))
                .groupBy("time_day", "user_id", "item_id")
                .agg(F.count(F.lit(1)).alias("rows"), *type_count_aggs()))
    per_user = (restrict_to_catalog(per_pair, catalog).groupBy("time_day", "user_id")
                .agg(F.sum("rows").alias("rows"),
                     *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
                     F.count(F.lit(1)).alias("pairs")))
    return (per_user.groupBy("time_day")
            .agg(F.sum("rows").alias("rows"),
                 *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
                 F.count(F.lit(1)).alias("users"),
                 F.sum("pairs").alias("pairs")))

"""Activity counts over the catalog log: hourly and daily counts, buyers,
per-user totals and per-day totals.

Each public function takes ``(spark, folder)`` and returns a lazy DataFrame;
each ``*_SQL`` constant states the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import activity, audit
from cartcast.plans.shop import ShopData
from cartcast.plans.shop_sql import with_shop

TYPE_COUNTS_SQL = """
    CAST(count(*) FILTER (WHERE behavior_type = 1) AS BIGINT) AS type_1,
    CAST(count(*) FILTER (WHERE behavior_type = 2) AS BIGINT) AS type_2,
    CAST(count(*) FILTER (WHERE behavior_type = 3) AS BIGINT) AS type_3,
    CAST(count(*) FILTER (WHERE behavior_type = 4) AS BIGINT) AS type_4"""


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Action counts per (event hour, user, catalog item) for buyers."""
    return ShopData.from_folder(spark, folder).hourly_counts


HOURLY_COUNTS_SQL = with_shop(f"""
SELECT time, user_id, item_id, {TYPE_COUNTS_SQL}
FROM catlog
WHERE user_id IN (SELECT user_id FROM catlog WHERE behavior_type = 4)
GROUP BY time, user_id, item_id
""")


def daily_counts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Action counts per (day, user, catalog item) for all users."""
    return ShopData.from_folder(spark, folder).daily_counts_all


DAILY_COUNTS_ALL_SQL = with_shop("SELECT * FROM daily_all")


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Action counts per (day, user, catalog item) for buyers: the feature input."""
    return ShopData.from_folder(spark, folder).daily_counts


DAILY_COUNTS_SQL = with_shop("SELECT * FROM daily")


def user_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with catalog activity: purchases (0 if none) and all actions."""
    return activity.user_purchase_totals(ShopData.from_folder(spark, folder).catalog_log)


USER_PURCHASE_TOTALS_SQL = with_shop("""
SELECT user_id, CAST(count(*) FILTER (WHERE behavior_type = 4) AS BIGINT) AS purchases,
       count(*) AS actions
FROM catlog GROUP BY user_id
""")


def buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least one catalog purchase on any day, with that count."""
    return activity.buyers(ShopData.from_folder(spark, folder).catalog_log)


BUYERS_SQL = with_shop("""
SELECT user_id, count(*) AS purchases FROM catlog WHERE behavior_type = 4 GROUP BY user_id
""")


def daily_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, rows per action code, active users and active pairs."""
    shop = ShopData.from_folder(spark, folder)
    return activity.daily_action_totals(shop.valid_events(), shop.catalog)


DAILY_ACTION_TOTALS_SQL = with_shop(f"""
SELECT CAST(time AS DATE) AS time_day, count(*) AS rows, {TYPE_COUNTS_SQL},
       count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, item_id)) AS pairs
FROM catlog GROUP BY 1
""")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` daily-count rows in (day, user, item) order."""
    daily = ShopData.from_folder(spark, folder).daily_counts
    return audit.preview_rows(daily, ["time_day", "user_id", "item_id"], n)


PREVIEW_ROWS_SQL = with_shop("""
SELECT * FROM daily ORDER BY time_day, user_id, item_id LIMIT 5
""")

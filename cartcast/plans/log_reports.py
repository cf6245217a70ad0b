"""Reports on the raw inputs: validated log, quarantine, catalog audits,
profiles, late arrivals and the time-ordered log.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
shop's ``behavior_log``, ``item_catalog`` and ``user_allowlist`` tables, and
returns a lazy DataFrame.  Each ``*_SQL`` constant states the same result in
plain SQL over views of those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import audit
from cartcast.operators.prepare import catalog_item_ids
from cartcast.plans.shop import ShopData
from cartcast.plans.shop_sql import with_shop
from cartcast.session import fresh_location
from cartcast.sources.stage import write_table, written


def scan_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid log rows with declared types, the event hour, its day and time of day."""
    return ShopData.from_folder(spark, folder).valid_log()


SCAN_BEHAVIOR_LOG_SQL = with_shop("""
SELECT user_id, item_id, behavior_type, user_geohash, item_category, event_time,
       CAST(event_time AS DATE) AS time_day, strftime(event_time, '%H:%M:%S') AS time_hour,
       arrived_at
FROM valid_rows
""")


def quarantine_bad_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid log rows, every column as read, with the reason they were set aside; written
    beside the valid log."""
    shop, out = ShopData.from_folder(spark, folder), fresh_location(spark, "checked_log")
    write_table(shop.valid_log(), f"{out}/valid")
    return written(shop.quarantined_log(), f"{out}/quarantine")


QUARANTINE_BAD_LOG_ROWS_SQL = with_shop("""
SELECT user_id, item_id, behavior_type, user_geohash, item_category, time, arrived_at,
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN item_id IS NULL THEN 'null_item_id'
            WHEN time IS NULL THEN 'null_time'
            ELSE 'bad_time' END AS reason
FROM checked
WHERE user_id IS NULL OR item_id IS NULL OR event_time IS NULL
""")


def scan_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog item ids by column name, repeats and exact copies kept."""
    return ShopData.from_folder(spark, folder).catalog


SCAN_ITEM_CATALOG_SQL = "SELECT item_id FROM item_catalog"


def allowlist_source(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct users whose forecasts are wanted."""
    return ShopData.from_folder(spark, folder).tables.allowlist(spark, distinct=True)


ALLOWLIST_SOURCE_SQL = "SELECT DISTINCT user_id FROM user_allowlist WHERE user_id IS NOT NULL"


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row on user, item, action code and time text."""
    return audit.duplicate_row_count(ShopData.from_folder(spark, folder).log)


DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS copies FROM behavior_log
      GROUP BY user_id, item_id, behavior_type, time)
"""


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each four-column tuple occurring more than once, with its copies."""
    return audit.repeated_rows(ShopData.from_folder(spark, folder).log)


REPEATED_ROWS_SQL = """
SELECT user_id, item_id, behavior_type, time, count(*) AS copies
FROM behavior_log GROUP BY user_id, item_id, behavior_type, time HAVING count(*) > 1
"""


def catalog_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Whether catalog item ids are unique, with row and distinct counts."""
    return audit.key_uniqueness(ShopData.from_folder(spark, folder).catalog, "item_id")


CATALOG_KEY_UNIQUE_SQL = """
SELECT count(*) AS rows, count(DISTINCT item_id) AS distinct_items,
       count(*) = count(DISTINCT item_id) AS is_unique
FROM item_catalog
"""


def distinct_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog item ids with repeats removed."""
    return catalog_item_ids(ShopData.from_folder(spark, folder).catalog)


DISTINCT_CATALOG_ITEMS_SQL = "SELECT DISTINCT item_id FROM item_catalog"


def top_item_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The five catalog ids with the most rows (ties to the smaller id), ranked."""
    return audit.top_key_frequencies(ShopData.from_folder(spark, folder).catalog, "item_id", 5)


TOP_ITEM_FREQUENCIES_SQL = """
SELECT item_id, rows, CAST(rank AS INTEGER) AS rank FROM (
    SELECT item_id, count(*) AS rows,
           row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank
    FROM item_catalog GROUP BY item_id)
WHERE rank <= 5
"""


def log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per log column: its type, the row count and its non-null count."""
    tables = ShopData.from_folder(spark, folder).tables
    return audit.table_profile(spark.read.parquet(tables.behavior_log))


LOG_PROFILE_SQL = """
SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(user_id) AS non_null FROM behavior_log
UNION ALL SELECT 'item_id', 'bigint', count(*), count(item_id) FROM behavior_log
UNION ALL SELECT 'behavior_type', 'int', count(*), count(behavior_type) FROM behavior_log
UNION ALL SELECT 'user_geohash', 'string', count(*), count(user_geohash) FROM behavior_log
UNION ALL SELECT 'item_category', 'bigint', count(*), count(item_category) FROM behavior_log
UNION ALL SELECT 'time', 'string', count(*), count(time) FROM behavior_log
UNION ALL SELECT 'arrived_at', 'timestamp_ntz', count(*), count(arrived_at) FROM behavior_log
"""


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: valid rows, late rows, rows arriving on a later date, largest delay."""
    shop = ShopData.from_folder(spark, folder)
    return audit.late_arrivals_by_day(shop.log)


LATE_ARRIVALS_BY_DAY_SQL = with_shop("""
SELECT CAST(event_time AS DATE) AS time_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 7200000000) AS late_rows,
       count(*) FILTER (WHERE CAST(arrived_at AS DATE) > CAST(event_time AS DATE)) AS next_day_rows,
       max(epoch_us(arrived_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM valid_rows GROUP BY 1
""")


def log_sorted_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows numbered in event-time order with explicit tie-breakers."""
    shop = ShopData.from_folder(spark, folder)
    return audit.log_sorted_by_time(shop.log)


LOG_SORTED_BY_TIME_SQL = with_shop("""
SELECT row_number() OVER (ORDER BY event_time, user_id, item_id,
                          behavior_type NULLS FIRST, arrived_at) AS position,
       user_id, item_id, behavior_type, event_time, arrived_at
FROM valid_rows
""")

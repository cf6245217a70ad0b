"""Validating the behaviour log and restricting it to the catalog.

A log row is usable when it has a user, an item and a readable event hour.
Unusable rows are not dropped silently: they are routed, with a reason, to a
quarantine table, and the valid and quarantined tables together hold every
log row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.timeparse import event_day, event_hour, invalid_reason, time_of_day
from cartcast.sources.tables import LOG_SCHEMA

VALID_LOG_COLUMNS = ("user_id", "item_id", "behavior_type", "user_geohash", "item_category",
                     "event_time", "time_day", "time_hour", "arrived_at")
QUARANTINE_COLUMNS = tuple(name for name, _ in LOG_SCHEMA) + ("reason",)
CATALOG_LOG_COLUMNS = ("user_id", "item_id", "behavior_type", "time")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``time`` (null when unreadable)."""
    return df.withColumn("event_time", event_hour("time"))


def with_validation(log: DataFrame) -> DataFrame:
    """Add ``event_time`` (the event hour, TIMESTAMP_NTZ) and ``reason`` (null if valid)."""
    parsed = with_event_time(log)
    return parsed.withColumn("reason", invalid_reason(parsed=F.col("event_time")))


def valid_log(log: DataFrame) -> DataFrame:
    """Valid rows with the event hour, its day and its time of day; repeats kept."""
    checked = with_validation(log).filter(F.col("reason").isNull())
    return checked.select(
        "user_id", "item_id", "behavior_type", "user_geohash", "item_category", "event_time",
        event_day("event_time").alias("time_day"), time_of_day("event_time").alias("time_hour"),
        "arrived_at")


def valid_events(log: DataFrame) -> DataFrame:
    """Only the columns the counting work needs: keys, code, event hour."""
    keyed = (log.select("user_id", "item_id", "behavior_type", "time")
             .filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))
    return (with_event_time(keyed)
            .filter(F.col("event_time").isNotNull())
            .drop("time"))


def quarantined_log(log: DataFrame) -> DataFrame:
    """Invalid rows with every column as read and the reason they were set aside."""
    return (with_validation(log).filter(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def catalog_item_ids(catalog: DataFrame) -> DataFrame:
    """Distinct catalog item ids (map-side combined, then one small shuffle)."""
    return catalog.select("item_id").filter(F.col("item_id").isNotNull()).distinct()


def restrict_to_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose item is in the catalog, once each however often it repeats there.

    A left-semi join never multiplies rows, so the catalog's repeats can stay:
    AQE splits the partition of a popular item only when both sides come
    straight from their shuffle, without a distinct in between.
    """
    return events.join(catalog.select("item_id"), "item_id", "left_semi").select(*events.columns)


def catalog_log(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid log rows on catalog items: user_id, item_id, behavior_type, time (event hour)."""
    events = restrict_to_catalog(valid_events(log), catalog)
    return events.select("user_id", "item_id", "behavior_type", F.col("event_time").alias("time"))


def event_span(log: DataFrame) -> DataFrame:
    """First and last event hour among valid rows (one row).

    The aggregates skip unreadable hours themselves; a filter would parse every text twice."""
    hour = event_hour("time")
    return (log.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .agg(F.min(hour).alias("first"), F.max(hour).alias("last")))


def day_bounds(log: DataFrame):
    """(first, last) event day among valid rows, as ``datetime.date`` (None if empty).

    One aggregate over the key and time columns; two values reach the driver.
    """
    row = event_span(log).first()
    first = row["first"].date() if row["first"] is not None else None
    last = row["last"].date() if row["last"] is not None else None
    return first, last

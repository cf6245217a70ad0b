"""Lazily built tables of one shop's log, shared by the reports and jobs.

``ShopData`` holds the inputs and derives the catalog log, the daily counts
and the feature sets on demand.  All derived tables are lazy DataFrames; the
only values computed eagerly are the first and last event day (two dates).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators import activity, features
from cartcast.operators.prepare import (catalog_log, day_bounds, restrict_to_catalog, valid_events,
                                       valid_log, quarantined_log)
from cartcast.session import freeze
from cartcast.sources.tables import ShopTables


class ShopData:
    """Inputs of one shop and the tables derived from them.

    ``buyers_before``: when set, buyers are users with a catalog purchase on
    an event day before it, so later purchases cannot select training rows.
    """

    def __init__(self, spark: SparkSession, tables: ShopTables,
                 buyers_before: dt.date | None = None):
        self.spark = spark
        self.tables = tables
        self.buyers_before = buyers_before

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "ShopData":
        return cls(spark, ShopTables.in_folder(folder), **kwargs)

    # -- inputs -----------------------------------------------------------
    @cached_property
    def log(self) -> DataFrame:
        return self.tables.log(self.spark)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.tables.catalog(self.spark)

    @cached_property
    def allowlist(self) -> DataFrame:
        return self.tables.allowlist(self.spark)

    # -- derived tables ---------------------------------------------------
    @cached_property
    def catalog_log(self) -> DataFrame:
        return catalog_log(self.log, self.catalog)

    @cached_property
    def bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """(first, last) event day among valid log rows."""
        return day_bounds(self.log)

    def valid_log(self) -> DataFrame:
        return valid_log(self.log)

    def quarantined_log(self) -> DataFrame:
        return quarantined_log(self.log)

    @property
    def first_day(self) -> dt.date:
        return self._require(self.bounds[0])

    @property
    def last_day(self) -> dt.date:
        return self._require(self.bounds[1])

    @staticmethod
    def _require(day):
        if day is None:
            raise ValueError("the behaviour log has no valid rows")
        return day

    @cached_property
    def daily_counts_all(self) -> DataFrame:
        """Counts per (day, user, catalog item) for every user.

        Frozen once (checkpointed to the shared folder when one is set): the
        buyer list, the buyer filter and every feature table read this
        aggregate instead of scanning the log again.
        """
        return freeze(self._count_days(self.valid_events()))

    def _count_days(self, events: DataFrame) -> DataFrame:
        """Count first and then look items up in the catalog, so that the rows of a
        popular item are combined by (day, user, item) before they meet."""
        counts = activity.daily_counts_all(events.withColumnRenamed("event_time", "time"))
        return restrict_to_catalog(counts, self.catalog)

    def days_before(self, target_day: dt.date) -> DataFrame:
        """Daily counts of buyers on a target day and the days its features look back on.

        Only these days are counted; the buyers come from the purchases of all days."""
        first = target_day - dt.timedelta(days=features.LOOKBACK_DAYS)
        day = F.to_date("event_time")
        events = self.valid_events()
        bought = events.filter(F.col("behavior_type") == F.lit(activity.PURCHASE_CODE))
        if self.buyers_before is not None:
            bought = bought.filter(day < F.lit(self.buyers_before))
        counts = self._count_days(events.filter(day.between(F.lit(first), F.lit(target_day))))
        return activity.restrict_to_buyers(counts, restrict_to_catalog(bought, self.catalog))

    @cached_property
    def buyer_ids(self) -> DataFrame:
        if self.buyers_before is None:
            return activity.buyers_from_counts(self.daily_counts_all)
        return (self.daily_counts_all
                .filter((F.col("type_4") > 0) & (F.col("time_day") < F.lit(self.buyers_before)))
                .select("user_id"))

    @cached_property
    def daily_counts(self) -> DataFrame:
        """Daily counts of buyers: the input of every feature table."""
        return activity.restrict_to_buyers(self.daily_counts_all, self.buyer_ids)

    @cached_property
    def hourly_counts(self) -> DataFrame:
        hourly = restrict_to_catalog(
            activity.hourly_counts_all(self.valid_events().withColumnRenamed("event_time", "time")), self.catalog)
        return activity.restrict_to_buyers(hourly, activity.buyers(self.catalog_log))

    # -- feature sets -----------------------------------------------------
    def training_set(self, target_day: dt.date | None = None) -> DataFrame:
        """Default target day: the day before the last event day."""
        day = target_day or self.last_day - dt.timedelta(days=1)
        return features.training_rows(self.days_before(day), day)

    def test_set(self, target_day: dt.date | None = None) -> DataFrame:
        """Default target day: the last event day (a later day would read as all zeros)."""
        day = target_day or self.last_day
        if day > self.last_day:
            raise ValueError(f"target day {day} is after the last event day {self.last_day}")
        return features.training_rows(self.days_before(day), day)

    def scoring_set(self, target_day: dt.date | None = None, allowlisted: bool = True) -> DataFrame:
        """Default target day: the day after the log ends."""
        day = target_day or self.last_day + dt.timedelta(days=1)
        return features.scoring_rows(self.days_before(day), day,
                                     self.allowlist if allowlisted else None)

    def training_set_range(self) -> DataFrame:
        first = self.first_day + dt.timedelta(days=features.LOOKBACK_DAYS)
        last = self.last_day - dt.timedelta(days=1)
        return features.training_rows_range(self.daily_counts, first, last)

    def last_day_candidates(self) -> DataFrame:
        return features.last_day_rows(self.days_before(self.last_day), self.last_day)

    def valid_events(self) -> DataFrame:
        return valid_events(self.log)

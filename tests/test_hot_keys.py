"""A heavy user or a popular item is shared out over tasks, and one day's features read few days."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cartcast.plans.shop import ShopData


@pytest.fixture
def no_broadcasts(spark):
    """Joins shuffle, and partitions count as skewed at test size."""
    wanted = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _executed(df) -> str:
    query = df._jdf.queryExecution()
    query.executedPlan().execute().count()
    return query.executedPlan().toString()


def test_heavy_user_is_split_below_the_window(spark, data_root, no_broadcasts):
    shop = ShopData.from_folder(spark, os.path.join(data_root, "sf0.01"))
    plan = _executed(shop.training_set()).split("Initial Plan")[0]
    assert "SortMergeJoin(skew=true)" in plan
    above = plan.split("SortMergeJoin")[0]
    assert "Window" in above
    assert any("hashpartitioning(user_id" in line and "item_id" in line for line in above.splitlines())


def test_one_day_counts_only_the_days_it_needs(spark, data_root):
    shop = ShopData.from_folder(spark, os.path.join(data_root, "sf0.001"))
    day = shop.last_day
    days = {r["time_day"] for r in shop.days_before(day).select("time_day").distinct().collect()}
    assert days == {day - dt.timedelta(days=n) for n in range(4)}

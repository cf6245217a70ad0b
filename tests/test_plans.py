"""Physical plans of the feature and count paths: built-in expressions only,
no Cartesian products, the day window partitioned by pair, and scans that
read only the columns they need."""

from __future__ import annotations

import os

import pytest

from cartcast.plans import activity_reports, feature_reports
from cartcast.plans.shop import ShopData

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    lambda *shop: ShopData.from_folder(*shop).training_set(),  # the reports return these as written
    lambda *shop: ShopData.from_folder(*shop).training_set_range(),
    lambda *shop: ShopData.from_folder(*shop).scoring_set(),
    feature_reports.candidate_pairs, feature_reports.candidate_context_features,
    activity_reports.hourly_counts, activity_reports.daily_action_totals,
])
def test_no_python_or_cartesian_steps(spark, data_root, report):
    plan = _plan(report(spark, os.path.join(data_root, "sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_feature_window_is_partitioned_by_pair(spark, data_root):
    plan = _plan(ShopData.from_folder(spark, os.path.join(data_root, "sf0.001")).training_set_range())
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert window_lines
    assert all("user_id" in line and "item_id" in line for line in window_lines)


def test_log_scan_reads_only_needed_columns(spark, data_root):
    shop = ShopData.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = shop.catalog_log._jdf.queryExecution().executedPlan().toString()
    assert "user_geohash" not in plan and "item_category" not in plan

"""Every report that has a plain-SQL statement gives the same rows as that
statement run on DuckDB, on the regular tables and on the copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from sql_compare import compare

REPORT_MODULES = ("log_reports", "activity_reports", "feature_reports", "metric_reports")


def report_pairs():
    pairs = []
    for module_name in REPORT_MODULES:
        module = importlib.import_module(f"cartcast.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                pairs.append(pytest.param(fn, sql, id=name))
    return pairs


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("report,sql", report_pairs())
def test_report_matches_sql(spark, data_root, folder_name, report, sql):
    folder = os.path.join(data_root, folder_name)
    problems = compare(report(spark, folder), folder, sql)
    assert not problems, problems

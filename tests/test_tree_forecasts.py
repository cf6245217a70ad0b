"""The tree and regression forecasts on rows made up for the tests, in which carts of the day
before decide who buys; also without training rows and without a holdout."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cartcast.operators import evaluation
from cartcast.plans import jobs
from cartcast.plans.staging import StageRunner
from cartcast.sources.stage import read_pairs_csv

SEED = 3


@pytest.fixture(scope="module")
def rows(spark):
    made = spark.range(900).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("item_id"),
                                   (F.col("id") % 5).alias("type_1_before1"), (F.col("id") % 3).alias("type_2_before1"),
                                   (F.col("id") % 4).alias("type_3_before1"))
    return made.withColumn("labels", (F.col("type_3_before1") == 3).cast("double")).cache()


FORECASTS = {
    "boosted": jobs.forecast_boosted_from,
    "forest": jobs.forecast_forest_from,
    "regressor": lambda runner, train, last: jobs.forecast_regressor_from(runner, train, last, SEED, 0.3),
}


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_finds_who_buys(spark, rows, tmp_path, name):
    runner = StageRunner(spark, str(tmp_path))
    result = FORECASTS[name](runner, rows.where("user_id % 2 = 0 OR labels = 1"), rows.drop("labels"))
    wanted = {r.user_id for r in rows.where("labels = 1").collect()}
    assert {r.user_id for r in result.table.where("prediction = 1").collect()} == wanted
    assert {r.user_id for r in read_pairs_csv(spark, runner.path("predictions")).collect()} == wanted
    report = json.loads(spark.read.text(runner.path(f"reports/forecast_{name}")).first()[0])
    assert report == pytest.approx(result.reports[f"forecast_{name}"])
    if name == "forest":
        assert report["cv_f1"] > 0.99 and report["training_predicted_positives"] == len(wanted)


@pytest.mark.parametrize("name", FORECASTS)
def test_without_training_rows_nothing_is_predicted(spark, rows, tmp_path, name):
    result = FORECASTS[name](StageRunner(spark, str(tmp_path)), rows.where("false"), rows.drop("labels"))
    assert result.table.count() == 900 and result.table.where("prediction = 1").isEmpty()


def test_a_regressor_without_holdout_uses_all_rounds(spark, rows, tmp_path):
    train = rows.where(~evaluation.holdout_flag(SEED))
    result = FORECASTS["regressor"](StageRunner(spark, str(tmp_path)), train, rows.drop("labels"))
    assert result.reports["forecast_regressor"]["best_round"] == 20
    assert result.table.where("prediction = 1").count() == rows.where("labels = 1").count()

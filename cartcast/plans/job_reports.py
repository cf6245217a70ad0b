"""Jobs over a shop folder, each run into a fresh output folder under the
shared work location, returning the job's main table.

Each public function takes ``(spark, folder)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.features import PAIR_KEYS, TRAINING_COLUMNS
from cartcast.plans import jobs
from cartcast.plans.metric_reports import DEFAULT_SPLIT_SEED
from cartcast.plans.shop import ShopData
from cartcast.plans.feature_reports import TRAINING_SET_SQL
from cartcast.plans.shop_sql import SCORING_SET_CTE, with_shop
from cartcast.plans.staging import StageRunner
from cartcast.session import fresh_location
from cartcast.sources.stage import (read_daily_counts, read_pairs_csv, read_stage_csv,
                                    training_types, write_daily_counts, write_indexed_csv,
                                    write_pairs_csv, write_table)
from cartcast.sources.tables import ShopTables
from cartcast.streaming import incremental

DAY = dt.timedelta(days=1)


def prepare_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the inputs, quarantine invalid rows and write the catalog log; the
    catalog log is returned as read back from its written table."""
    out = fresh_location(spark, "prepare_log")
    return jobs.run_prepare(spark, ShopTables.in_folder(folder), out).table


PREPARE_LOG_SQL = with_shop("SELECT * FROM catlog")


def activity_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly counts and day-partitioned daily counts of buyers; return the
    daily counts as read back."""
    out = fresh_location(spark, "activity_tables")
    cat_log = jobs.run_prepare(spark, ShopTables.in_folder(folder), out).table
    return jobs.run_activity(spark, cat_log, out).table


ACTIVITY_TABLES_SQL = with_shop("SELECT * FROM daily")


def scan_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts written partitioned by day and read back with declared types."""
    out = fresh_location(spark, "daily_counts")
    write_daily_counts(ShopData.from_folder(spark, folder).daily_counts, out)
    return read_daily_counts(spark, out)


SCAN_DAILY_COUNTS_SQL = with_shop("SELECT * FROM daily")


def scan_stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training set written as a CSV with a leading unnamed row index, then read
    back by header name with counts as BIGINT and labels as DOUBLE."""
    out = fresh_location(spark, "training_set_csv")
    train = ShopData.from_folder(spark, folder).training_set()
    write_indexed_csv(train, out, order=PAIR_KEYS)
    return read_stage_csv(spark, out, training_types(TRAINING_COLUMNS))


SCAN_STAGE_TABLE_SQL = TRAINING_SET_SQL


def write_stage_table(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog log written twice to one location in overwrite mode, read back."""
    out = fresh_location(spark, "catalog_log")
    cat_log = ShopData.from_folder(spark, folder).catalog_log
    write_table(cat_log, out)
    write_table(cat_log, out)
    return spark.read.parquet(out)


WRITE_STAGE_TABLE_SQL = with_shop("SELECT * FROM catlog")


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the scoring set with carts yesterday, written as a UTF-8 CSV with
    header user_id,item_id and read back."""
    out = fresh_location(spark, "predictions")
    scoring = ShopData.from_folder(spark, folder).scoring_set()
    write_pairs_csv(scoring.filter(F.col("type_3_before1") > 0).select(*PAIR_KEYS), out)
    return read_pairs_csv(spark, out)


WRITE_PREDICTIONS_SQL = with_shop(
    "SELECT user_id, item_id FROM scoring WHERE type_3_before1 > 0", SCORING_SET_CTE)


# -- forecasts ------------------------------------------------------------------

def forecast_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced logistic forecast: every allowlisted scoring pair with its
    probability and prediction; pairs predicted to buy are written as CSV."""
    shop = ShopData.from_folder(spark, folder)
    runner = StageRunner(spark, fresh_location(spark, "forecast_logistic"))
    return jobs.forecast_logistic_from(runner, shop.training_set(), shop.scoring_set()).table


def forecast_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree forecast for every pair active on the last log day."""
    shop = ShopData.from_folder(spark, folder)
    runner = StageRunner(spark, fresh_location(spark, "forecast_boosted"))
    return jobs.forecast_boosted_from(runner, shop.training_set(), shop.last_day_candidates()).table


def forecast_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest forecast for every pair active on the last log day."""
    shop = ShopData.from_folder(spark, folder)
    runner = StageRunner(spark, fresh_location(spark, "forecast_forest"))
    return jobs.forecast_forest_from(runner, shop.training_set(), shop.last_day_candidates()).table


def forecast_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-loss boosting forecast (early-stopped) for every pair active on the
    last log day; pairs scoring above zero are predicted."""
    shop = ShopData.from_folder(spark, folder)
    runner = StageRunner(spark, fresh_location(spark, "forecast_regressor"))
    return jobs.forecast_regressor_from(runner, shop.training_set(), shop.last_day_candidates(),
                                        DEFAULT_SPLIT_SEED).table


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The whole restartable run from raw inputs to the predicted next-day pairs."""
    out = fresh_location(spark, "next_day_forecast")
    return jobs.run_next_day_forecast(spark, ShopTables.in_folder(folder), out).table


def incremental_daily_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts kept current by merging the log one arrival day at a time."""
    shop = ShopData.from_folder(spark, folder)
    out = fresh_location(spark, "incremental_daily_counts")
    incremental.merge_by_arrival_day(spark, shop.log, shop.catalog, out)
    return incremental.stored_daily_counts(spark, out)


INCREMENTAL_DAILY_COUNTS_MERGE_SQL = with_shop("SELECT * FROM daily_all")

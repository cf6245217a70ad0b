"""Cut-offs, model comparison, retraining and split minimums.  All rows are made up for the tests,
apart from the shop tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartcast.operators import evaluation, features
from cartcast.operators.logistic import fit_logistic
from cartcast.plans import feature_reports, forecast_reports, log_reports, model_reports
from cartcast.plans.shop import ShopData


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def planted(spark):
    """Rows of three target days; carts of yesterday decide the label, with some noise."""
    def part(n, salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))

    rows = spark.range(1500).select(
        F.date_add(F.lit(dt.date(2025, 1, 1)), part(3, 9).cast("int")).alias("target_day"), F.col("id").alias("user_id"),
        F.lit(1).cast("bigint").alias("item_id"), *[part(n, n).alias(c) for n, c in zip((9, 5, 3), features.BEFORE1_COLUMNS)],
        *[part(n, n).alias(c) for n, c in zip((9, 5, 3), features.CONTINUITY2_COLUMNS)], part(10, 4).alias("noise"))
    label = (F.col("type_3_before1") * 2 + F.col("type_1_before1") / 4 + F.col("noise") / 4) > 5
    return rows.withColumn("labels", label.cast("double")).drop("noise").cache()


def test_cutoffs_match_a_direct_filter(spark):
    rows = [(i % 101 / 100, float(i % 7 == 0)) for i in range(1000)]
    table = forecast_reports.cutoff_table(spark.createDataFrame(rows, "probability double, labels double"), 200).collect()
    for r in table:
        above = [label for p, label in rows if p > r.cutoff_percent / 100]
        assert (r.predicted, r.hits, r.actual) == (len(above), sum(above), 200)
        assert r.f1 == pytest.approx(2 * sum(above) / (len(above) + 200))
    assert [r.cutoff_percent for r in table if r.best] == [max(table, key=lambda r: (r.f1, -r.cutoff_percent)).cutoff_percent]
    none = forecast_reports.cutoff_table(spark.createDataFrame([], "probability double, labels double"), 0).collect()
    assert [r.cutoff_percent for r in none if r.best] == [5] and {r.f1 for r in none} == {0.0}


def test_families_find_a_planted_signal(planted):
    families = {name: forecast_reports.MODEL_FAMILIES[name] for name in ("logistic", "forest", "regressor")}
    train, test = planted.where("target_day < '2025-01-03'"), planted.where("target_day = '2025-01-03'")
    found = forecast_reports.compare_families(train, test, families).collect()
    assert [r.model for r in found] == list(families) and sum(r.best for r in found) == 1
    assert all(r.auc > 0.9 and r.rows == test.count() for r in found)
    untrained = forecast_reports.compare_families(train.where("false"), test, families).collect()
    assert [(r.auc, r.predicted, r.best) for r in untrained] == [(0.5, 0, True), (0.5, 0, False), (0.5, 0, False)]


def test_saved_and_fresh_models_by_day(spark, folder, tmp_path):
    shop = ShopData.from_folder(spark, folder)
    found = forecast_reports.saved_against_fresh(spark, shop, str(tmp_path)).orderBy("target_day").collect()
    assert [r.target_day for r in found] == [shop.last_day - dt.timedelta(days=n) for n in range(6, -1, -1)]
    assert found[0].saved_auc == found[0].fresh_auc
    assert spark.read.parquet(str(tmp_path / "model")).count() == 7
    last = found[-1]
    model = model_reports.fit_balanced_logistic(shop.training_set_range())
    test = shop.test_set().withColumn("score", model.probability())
    assert last.rows == test.count()
    assert last.fresh_auc == pytest.approx(evaluation.exact_auc(test).first()["auc"], abs=1e-6) if last.positives else True


def test_a_fit_without_rows_stops_at_once(planted):
    model = fit_logistic(planted.where("false"), model_reports.LOGISTIC_FEATURES)
    assert model.coefficients == (0.0,) * 6 and model.iterations <= 1


def test_sets_are_written_and_read_back(spark, folder, tmp_path):
    out = str(tmp_path / "train")
    for _ in range(2):
        rows = feature_reports.training_set(spark, folder, out_dir=out)
    assert rows.count() == spark.read.parquet(out).count() == ShopData.from_folder(spark, folder).training_set().count()
    assert all("/target_day=" in f for f in feature_reports.training_set_range(spark, folder).inputFiles())
    invalid = log_reports.quarantine_bad_log_rows(spark, folder)
    beside = invalid.inputFiles()[0].rsplit("/quarantine/", 1)[0] + "/valid"
    assert invalid.count() + spark.read.parquet(beside).count() == ShopData.from_folder(spark, folder).log.count()


def test_recent_rows_match_day_by_day_sums(spark, folder):
    shop = ShopData.from_folder(spark, folder)
    first, last, day = shop.first_day + dt.timedelta(days=7), shop.last_day + dt.timedelta(days=1), dt.timedelta(days=1)
    counts = {}
    for r in shop.daily_counts.collect():
        counts.setdefault((r.user_id, r.item_id), {})[r.time_day] = r
    want = set()
    for pair, own in counts.items():
        for target in (first + n * day for n in range((last - first).days + 1)):
            latest = next((n for n in range(1, 8) if target - n * day in own), None)
            if latest:
                sums = [sum(own[target - i * day][f"type_{k}"] for i in range(1, n + 1) if target - i * day in own)
                        for n in (1, 3, 7) for k in (1, 2, 3)]
                want.add((target, *pair, *sums, latest, float(target in own and own[target].type_4 > 0)))
    rows = [tuple(r) for r in features.recent_rows(shop.daily_counts, first, last).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_chances_never_fall_and_add_up(spark):
    rows = [(i % 50 / 50, float((i * 7919) % 100 < i % 50)) for i in range(2000)]
    checked = spark.createDataFrame(rows, "probability double, labels double")
    found = forecast_reports.chance_curve(checked).transform(checked).orderBy("probability").collect()
    chances = [r.purchase_chance for r in found]
    assert chances == sorted(chances) and 0 <= chances[0] and chances[-1] <= 1
    assert sum(chances) == pytest.approx(sum(label for _, label in rows))
    assert forecast_reports.chance_curve(checked.where("false")) is None

"""Night-by-night replay, streamed scores and new items, each beside a plain computation."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartcast.operators import features, recommend
from cartcast.operators.logistic import LogisticModel
from cartcast.plans import forecast_reports
from cartcast.plans.model_reports import LOGISTIC_FEATURES, fit_balanced_logistic
from cartcast.plans.shop import ShopData
from cartcast.session import freeze
from cartcast.streaming import forecast
from cartcast.streaming.counts import read_log_stream

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_nights_know_only_what_had_arrived(spark, folder):
    shop = ShopData.from_folder(spark, folder)
    found = {r.target_day: r for r in forecast_reports.replay_nights(shop).collect()}
    assert sorted(found) == [shop.first_day + n * DAY for n in range(4, (shop.last_day - shop.first_day).days + 1)]
    listed = {r.user_id for r in shop.allowlist.collect()}
    for day in (shop.first_day + 9 * DAY, shop.last_day):
        night = ShopData.from_folder(spark, folder)
        known = shop.log.where((F.to_date("arrived_at") < F.lit(day)) & (F.substring(F.trim("time"), 1, 10) < F.lit(str(day))))
        night.log = freeze(known)
        train = features.training_rows_range(night.daily_counts, shop.first_day + 3 * DAY, day - DAY)
        model = fit_balanced_logistic(train)
        rows = night.scoring_set(day).select("user_id", "item_id", model.probability().alias("p")).collect()
        predicted = {(r.user_id, r.item_id) for r in rows if r.p > 0.5}
        bought = {(r.user_id, r.item_id) for r in shop.daily_counts_all.where((F.col("time_day") == F.lit(day)) & (F.col("type_4") > 0)).collect()
                  if r.user_id in listed}
        own = found[day]
        assert (own.candidates, own.predicted, own.actual, own.hits) == (len(rows), len(predicted), len(bought), len(predicted & bought))
        assert own.f1 == pytest.approx(2 * own.hits / (own.predicted + own.actual) if own.predicted + own.actual else 0)


def test_streamed_scores_follow_late_rows(spark, folder, tmp_path):
    shop = ShopData.from_folder(spark, folder)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first = forecast_reports.save_model_before_last_week(shop, f"{out}/model")
    model = LogisticModel.load(spark, f"{out}/model", LOGISTIC_FEATURES)
    late = F.to_date("arrived_at") > F.lit(shop.last_day - 2 * DAY)
    for part in (shop.log.where(~late), shop.log.where(late)):  # the second run restarts from the checkpoint
        part.write.mode("append").parquet(landing)
        forecast.run_forecast(read_log_stream(spark, landing), shop.catalog, shop.allowlist, f"{out}/model", out, f"{out}/checkpoint", first)
        seen = ShopData.from_folder(spark, folder)
        seen.log = spark.read.parquet(landing)
        rows = features.restrict_to_allowlist(features.candidate_rows(seen.daily_counts_all, first, shop.last_day + DAY), shop.allowlist)
        want = {(r.target_day, r.user_id, r.item_id): r.p for r in rows.withColumn("p", model.probability()).collect()}
        scores = forecast.current_scores(spark, out).collect()
        assert len(scores) == len(want) > 0
        assert all(r.probability == pytest.approx(want[r.target_day, r.user_id, r.item_id]) for r in scores)
        assert all(r.prediction == int(r.probability > 0.5) for r in scores)


def test_items_that_cannot_score_high_enough_are_not_compared(spark, monkeypatch):
    """Made-up vectors: all users alike, items the shorter the larger their id."""
    rows = [(u, i) for u in range(100) for i in range(20) if (u + i) % 4] + [(u, 100 + u) for u in range(100)]
    log, compare, blocks = spark.createDataFrame(rows, "user_id long, item_id long"), recommend._best_of_blocks, []

    def factors(pairs, key, first):
        return pairs.select(F.col(key).alias("id"), F.array(first, F.lit(0.0)).cast("array<float>").alias("features")).distinct()

    def counted(wants, *rest):
        blocks.append(wants.count())
        return compare(wants, *rest)

    monkeypatch.setattr(recommend, "ALS", lambda **_: SimpleNamespace(fit=lambda pairs: SimpleNamespace(
        userFactors=factors(pairs, "user", F.lit(1.0)), itemFactors=factors(pairs, "item", 1 / (F.col("item") + 1)))))
    monkeypatch.setattr(recommend, "_best_of_blocks", counted)
    monkeypatch.setattr(recommend, "BLOCK", 20)
    found = recommend.recommend_new_items(log, log.select("user_id").distinct(), top=3).collect()
    assert {(r.user_id, r.rank, r.item_id) for r in found} == {
        (u, rank, i) for u in range(100) for rank, i in enumerate([i for i in range(20) if (u + i) % 4 == 0][:3], 1)}
    assert blocks == [100, 0]  # nobody goes on to the other five blocks


def test_ties_go_to_smaller_items():
    rng = np.random.default_rng(1)
    users = pd.DataFrame({"user_id": np.arange(600), "vector": list(rng.integers(0, 2, (600, 3)).astype("float32"))})
    items = pd.DataFrame({"item_id": np.arange(50)[::-1], "vector": list(rng.integers(0, 2, (50, 3)).astype("float32"))})
    seen = pd.DataFrame({"user_id": np.repeat(users["user_id"], 45), "item_id": np.tile(np.arange(45), 600)})[::2]
    found = pd.concat(recommend.best_of_block(users, items, seen, 5))
    vectors, taken = dict(zip(items["item_id"], items["vector"])), set(zip(seen["user_id"], seen["item_id"]))
    for user, vector in zip(users["user_id"], users["vector"]):
        best = sorted((-float(vector @ vectors[i]), i) for i in range(50) if (user, i) not in taken)[:5]
        assert list(found.loc[found["user_id"] == user, "item_id"]) == [i for _, i in best]

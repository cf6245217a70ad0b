"""Hand-worked results on a 24-row shop with odd rows mixed in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartcast.operators import features
from cartcast.plans import activity_reports, feature_reports, log_reports
from cartcast.plans.shop import ShopData
from shop_fixture import (INVALID_ROWS, LAST_DAY, REGULAR_ROWS, SCORING_EXPECTED,
                          TEST_EXPECTED, TRAINING_EXPECTED, write_shop)


@pytest.fixture(scope="module")
def shop_folder(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def _feature_map(df):
    out = {}
    for r in df.collect():
        out[(r["user_id"], r["item_id"])] = (
            tuple(r[f"type_{k}_before1"] for k in (1, 2, 3)),
            tuple(r[f"continuity_2_days_type{k}"] for k in (1, 2, 3)),
            tuple(r[f"continuity_3_days_type{k}"] for k in (1, 2, 3)),
            r["labels"])
    return out


def test_valid_and_quarantined_rows_partition_the_log(spark, shop_folder):
    valid = log_reports.scan_behavior_log(spark, shop_folder)
    bad = log_reports.quarantine_bad_log_rows(spark, shop_folder)
    assert valid.count() == len(REGULAR_ROWS)
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == sorted(reason for _, reason in INVALID_ROWS)
    padded = valid.filter((F.col("user_id") == 1) & (F.col("behavior_type") == 2)).first()
    assert padded["event_time"] == dt.datetime(2014, 12, 15, 10)
    assert padded["time_hour"] == "10:00:00"


def test_duplicates_buyers_and_counts(spark, shop_folder):
    dup = log_reports.duplicate_row_count(spark, shop_folder).first()
    assert dup["duplicate_rows"] == 1
    shop = ShopData.from_folder(spark, shop_folder)
    assert shop.catalog_log.count() == 23
    totals = {r["user_id"]: r["purchases"]
              for r in activity_reports.user_purchase_totals(spark, shop_folder).collect()}
    assert totals == {1: 1, 2: 1, 3: 0, 4: 2}
    assert activity_reports.hourly_counts(spark, shop_folder).count() == 19
    assert shop.daily_counts.count() == 17
    assert shop.last_day == LAST_DAY


def test_hourly_counts_sum_to_daily_counts(spark, shop_folder):
    hourly = activity_reports.hourly_counts(spark, shop_folder)
    summed = (hourly.groupBy(F.to_date("time").alias("time_day"), "user_id", "item_id")
              .agg(*[F.sum(f"type_{k}").alias(f"type_{k}") for k in (1, 2, 3, 4)]))
    daily = ShopData.from_folder(spark, shop_folder).daily_counts
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, daily.collect()))


def test_training_test_and_scoring_sets(spark, shop_folder):
    assert _feature_map(feature_reports.training_set(spark, shop_folder)) == TRAINING_EXPECTED
    assert _feature_map(feature_reports.test_set(spark, shop_folder)) == TEST_EXPECTED
    scoring = feature_reports.scoring_set(spark, shop_folder)
    assert {(r["user_id"], r["item_id"]) for r in scoring.collect()} == {(1, 10), (1, 20)}


def test_scoring_features_and_trailing_totals(spark, shop_folder):
    shop = ShopData.from_folder(spark, shop_folder)
    day = LAST_DAY + dt.timedelta(days=1)
    rows = features.candidate_rows(shop.daily_counts, day, day).collect()
    got = {(r["user_id"], r["item_id"]): (
        tuple(r[f"type_{k}_before1"] for k in (1, 2, 3)),
        tuple(r[f"continuity_2_days_type{k}"] for k in (1, 2, 3)),
        tuple(r[f"continuity_3_days_type{k}"] for k in (1, 2, 3)),
        tuple(r[f"u_b_count_in_{n}"] for n in (1, 2, 3))) for r in rows}
    assert got == SCORING_EXPECTED


def test_gap_day_excludes_pair_and_future_days_do_not_change_features(spark, shop_folder):
    range_rows = feature_reports.training_set_range(spark, shop_folder).collect()
    assert all((r["user_id"], r["item_id"]) != (1, 20) for r in range_rows)
    shop = ShopData.from_folder(spark, shop_folder)
    early = shop.daily_counts.filter(F.col("time_day") <= dt.date(2014, 12, 17))
    with_future = features.training_rows(shop.daily_counts, dt.date(2014, 12, 17))
    without_future = features.training_rows(early, dt.date(2014, 12, 17))
    assert sorted(map(tuple, with_future.collect())) == sorted(map(tuple, without_future.collect()))


def test_trailing_sums_are_monotone(spark, shop_folder):
    rows = feature_reports.training_set_range(spark, shop_folder).collect()
    for r in rows:
        for k in (1, 2, 3):
            assert (r[f"type_{k}_before1"] <= r[f"continuity_2_days_type{k}"]
                    <= r[f"continuity_3_days_type{k}"])


def test_no_leak_buyers_use_only_earlier_purchases(spark, shop_folder):
    rows = feature_reports.training_set_no_leak(spark, shop_folder).collect()
    # user 4 bought only on the last day, so with buyers chosen before 12-17 it is gone
    assert {(r["user_id"], r["item_id"]) for r in rows} == {(2, 10)}


def test_coverage_by_lookback_contains_the_three_day_rule(spark, shop_folder):
    by_rule = feature_reports.candidate_coverage_by_lookback(spark, shop_folder)
    three = sorted(tuple(r)[1:] for r in by_rule.filter(F.col("lookback") == 3).collect())
    plain = sorted(tuple(r) for r in feature_reports.candidate_coverage(spark, shop_folder).collect())
    assert three == plain
    for day in {r["target_day"] for r in by_rule.collect()}:
        cands = {r["lookback"]: r["candidates"] for r in by_rule.collect() if r["target_day"] == day}
        assert cands[1] >= cands[2] >= cands[3]

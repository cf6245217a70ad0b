"""Stage I/O round trips, restartable jobs and the incremental and streaming
counts, on the small hand-made shop."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cartcast.operators import activity, features
from cartcast.operators.features import TRAINING_COLUMNS
from cartcast.plans import jobs
from cartcast.plans.shop import ShopData
from cartcast.plans.staging import StageRunner
from cartcast.sources import stage
from cartcast.sources.tables import ShopTables, read_behavior_log
from cartcast.streaming import counts, incremental
from shop_fixture import write_shop


@pytest.fixture(scope="module")
def shop_folder(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop_io")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_log_is_bound_by_name_with_extra_and_index_columns(spark, tmp_path):
    path = str(tmp_path / "log.csv")
    with open(path, "w") as f:
        # made-up rows with an unnamed leading index and an extra column
        f.write(",extra,time,behavior_type,item_id,user_id\n")
        f.write("0,x,2014-12-14 09,1,10,1\n1,y,2014-12-15 10,4,20,2\n")
    df = read_behavior_log(spark, path, ["user_id", "item_id", "behavior_type", "time"], fmt="csv")
    assert _rows(df) == [(1, 10, 1, "2014-12-14 09"), (2, 20, 4, "2014-12-15 10")]


def test_indexed_stage_csv_round_trip(spark, shop_folder, tmp_path):
    train = ShopData.from_folder(spark, shop_folder).training_set()
    out = str(tmp_path / "train_csv")
    stage.write_indexed_csv(train, out, order=["user_id", "item_id"])
    header = open(sorted(glob.glob(f"{out}/*.csv"))[0]).readline().strip()
    assert header.startswith('"",user_id,item_id')
    back = stage.read_stage_csv(spark, out, stage.training_types(TRAINING_COLUMNS))
    assert _rows(back) == _rows(train)


def test_overwrite_replaces_and_empty_predictions_keep_the_header(spark, shop_folder, tmp_path):
    cat_log = ShopData.from_folder(spark, shop_folder).catalog_log
    out = str(tmp_path / "catlog")
    stage.write_table(cat_log, out)
    stage.write_table(cat_log, out)
    assert spark.read.parquet(out).count() == cat_log.count()
    empty = spark.createDataFrame([], "user_id bigint, item_id bigint")
    pairs = str(tmp_path / "pairs")
    stage.write_pairs_csv(empty, pairs)
    lines = [open(p).read() for p in glob.glob(f"{pairs}/*.csv")]
    assert "user_id,item_id\n" in lines
    assert stage.read_pairs_csv(spark, pairs).count() == 0


def test_daily_counts_partition_round_trip_and_pruning(spark, shop_folder, tmp_path):
    daily = ShopData.from_folder(spark, shop_folder).daily_counts
    out = str(tmp_path / "daily")
    stage.write_daily_counts(daily, out)
    back = stage.read_daily_counts(spark, out)
    assert _rows(back) == _rows(daily)
    one_day = back.filter(F.col("time_day") == F.lit("2014-12-16").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "time_day" in plan
    assert os.path.isdir(os.path.join(out, "time_day=2014-12-16"))


def test_next_day_forecast_resumes_after_a_stop(spark, shop_folder, tmp_path):
    tables = ShopTables.in_folder(shop_folder)
    fresh = jobs.run_next_day_forecast(spark, tables, str(tmp_path / "fresh"))
    expected = _rows(fresh.table)
    # stop after the early stages: run only the preparation into the same folder
    resumed_dir = str(tmp_path / "resumed")
    jobs.run_prepare(spark, tables, resumed_dir, StageRunner(spark, resumed_dir, tables.paths))
    resumed = jobs.run_next_day_forecast(spark, tables, resumed_dir)
    assert "catalog_log" in resumed.skipped and "training_set" in resumed.ran
    assert _rows(resumed.table) == expected
    again = jobs.run_next_day_forecast(spark, tables, resumed_dir)
    assert "predictions" in again.skipped and not again.ran
    assert _rows(again.table) == expected
    scoring = spark.read.parquet(f"{resumed_dir}/scoring_set")
    listed = {r["user_id"] for r in scoring.collect()}
    assert {r[0] for r in expected} <= listed <= {1, 2}


def test_incremental_merge_resumes_and_equals_batch_counts(spark, shop_folder, tmp_path):
    shop = ShopData.from_folder(spark, shop_folder)
    out = str(tmp_path / "merge")
    first = incremental.merge_by_arrival_day(spark, shop.log, shop.catalog, out, max_batches=2)
    assert len(first) == 2
    rest = incremental.merge_by_arrival_day(spark, shop.log, shop.catalog, out)
    assert set(first).isdisjoint(rest)
    assert _rows(incremental.stored_daily_counts(spark, out)) == _rows(shop.daily_counts_all)


def test_streamed_daily_counts_survive_a_restart(spark, shop_folder, tmp_path):
    shop = ShopData.from_folder(spark, shop_folder)
    landing = str(tmp_path / "landing")
    raw = spark.read.parquet(shop.tables.behavior_log)
    days = sorted(r[0] for r in raw.select(F.to_date("arrived_at")).distinct().collect())
    half = len(days) // 2
    out, ckpt = str(tmp_path / "stream_out"), str(tmp_path / "stream_ckpt")
    for part, chosen in enumerate((days[:half], days[half:])):
        (raw.filter(F.to_date("arrived_at").isin(chosen)).coalesce(1).write
         .parquet(f"{landing}/part={part}"))
        stream = counts.read_log_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        counts.run_daily_counts(stream, shop.catalog, out, ckpt)
    assert glob.glob(f"{ckpt}/state/**/*.changelog", recursive=True)  # kept on disk, not in the executors' heaps
    assert _rows(counts.current_daily_counts(spark, out)) == _rows(shop.daily_counts_all)


def test_a_micro_batch_is_counted_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def day(text):
        seen.add(1)
        return dt.date.fromisoformat(text)

    columns = counts.COUNT_COLUMNS
    batch = spark.range(30).select(day(F.lit("2025-03-01")).alias("time_day"), F.col("id").alias("user_id"), F.col("id").alias("item_id"),
                                   *[F.lit(1).cast("bigint").alias(c) for c in columns])
    publish = counts.revise_days(counts.daily_changelog(str(tmp_path)), f"{tmp_path}/features", counts.FEATURE_SCHEMA, lambda rows: rows)
    publish(batch, 0)
    assert seen.value == 30
    assert counts.current_daily_counts(spark, str(tmp_path)).count() == 30


def test_change_log_snapshots_read_the_same_as_the_full_history(spark, tmp_path):
    from cartcast.streaming.changelog import ChangeLog
    schema = "k bigint, v bigint"
    log = ChangeLog(str(tmp_path / "versions"), ["k"], ["v"], compact_every=2)
    latest = {}
    for batch_id in range(6):
        # made-up versions: each batch updates a few keys with new totals
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 3, 6, 2)]
        latest.update(dict(rows))
        log.write_batch(spark.createDataFrame(rows, schema), batch_id, schema)
    assert log.latest_snapshot(spark) == 4
    assert dict(map(tuple, log.current(spark, schema).collect())) == latest


def test_csv_text_with_commas_quotes_and_line_breaks(spark, tmp_path):
    path = str(tmp_path / "log.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        # made-up rows; the location text is deliberately awkward
        f.write('time,user_geohash,user_id,item_id,behavior_type\n" 2014-12-14 09\t","a,""b""\r\nç",1,10,\n2014-12-14 10,,2,20,4\n')
    df = read_behavior_log(spark, path, ["user_id", "behavior_type", "time", "user_geohash"], fmt="csv")
    assert {tuple(r) for r in df.collect()} == {(1, None, " 2014-12-14 09\t", 'a,"b"\r\nç'), (2, 4, "2014-12-14 10", None)}


def test_changed_input_gives_a_new_forecast(spark, tmp_path):
    folder, out = write_shop(spark, str(tmp_path / "shop")), str(tmp_path / "out")
    before = jobs.run_next_day_forecast(spark, ShopTables.in_folder(folder), out)
    rows = spark.read.parquet(f"{folder}/behavior_log.parquet")
    more = rows.where("user_id = 1 AND item_id = 10").withColumn("item_id", F.lit(30).cast("bigint"))
    more.write.mode("append").parquet(f"{folder}/behavior_log.parquet")
    after = jobs.run_next_day_forecast(spark, ShopTables.in_folder(folder), out, single_file=True)
    assert "catalog_log" in after.ran and not after.skipped and not before.skipped
    assert {tuple(r) for r in spark.read.parquet(f"{out}/scoring_set").select("user_id", "item_id").collect()} >= {(1, 10), (1, 30)}
    assert len(glob.glob(f"{out}/predictions/*.csv")) == 1
    assert not jobs.run_next_day_forecast(spark, ShopTables.in_folder(folder), out).ran


def test_a_merge_rewrites_only_the_days_it_touches(spark, shop_folder, tmp_path):
    shop, out = ShopData.from_folder(spark, shop_folder), str(tmp_path / "merge")
    incremental.merge_by_arrival_day(spark, shop.log, shop.catalog, out, days_per_job=1)
    touched = {os.path.basename(b): {os.path.basename(d) for d in glob.glob(f"{b}/time_day=*")}
               for b in glob.glob(f"{out}/versions/batch=*")}
    assert touched["batch=2014-12-16"] == {"time_day=2014-12-16"} and len(touched) > 3
    assert _rows(incremental.stored_daily_counts(spark, out)) == _rows(shop.daily_counts_all)


def test_streamed_hours_and_features_are_counted_without_state(spark, shop_folder, tmp_path):
    shop = ShopData.from_folder(spark, shop_folder)
    raw = spark.read.parquet(shop.tables.behavior_log)
    for part in range(2):  # the second run brings more rows of hours and days already counted
        raw.filter(F.abs(F.xxhash64("arrived_at", "item_id")) % 2 == part).coalesce(1).write.parquet(f"{tmp_path}/landing/part={part}")
        stream = counts.read_log_stream(spark, f"{tmp_path}/landing/*", max_files_per_trigger=1)
        counts.run_hourly_counts_with_cutoff(stream, shop.catalog, f"{tmp_path}/hours", f"{tmp_path}/hours_state", cutoff_hours=10**4)
        counts.run_daily_features(stream, shop.catalog, f"{tmp_path}/days", f"{tmp_path}/days_state")
    assert _rows(counts.current_hourly_counts(spark, f"{tmp_path}/hours")) == _rows(activity.hourly_counts_all(shop.catalog_log))
    wanted = features.candidate_rows(shop.daily_counts_all).select("target_day", *features.PAIR_KEYS, *features.FEATURE_COLUMNS)
    assert _rows(counts.current_daily_features(spark, f"{tmp_path}/days")) == _rows(wanted)
    assert not glob.glob(f"{tmp_path}/*_state/**/state/0", recursive=True)


def test_a_repeated_batch_replaces_its_counts_and_snapshot(spark, tmp_path):
    from cartcast.streaming.changelog import ChangeLog
    log = ChangeLog(str(tmp_path / "parts"), ["k"], ["v"], compact_every=2, combine=F.sum)
    for batch_id in (0, 1, 2, 2, 3):
        log.write_batch(spark.createDataFrame([(1, 10 ** batch_id)], "k bigint, v bigint"), batch_id, "k bigint, v bigint")
    assert [tuple(r) for r in log.current(spark, "k bigint, v bigint").collect()] == [(1, 1111)]

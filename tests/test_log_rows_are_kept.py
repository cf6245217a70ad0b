"""Streams and merges keep every log row.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartcast.functions.timeparse import event_hour
from cartcast.operators.prepare import event_span
from cartcast.streaming import changelog, counts, incremental
from shop_fixture import LOG_DDL


def _log(spark, rows):
    """Log rows from (user, event hour, arrival); all browse item 10."""
    return spark.createDataFrame(
        [(user, 10, 1, None, 1, time, arrived) for user, time, arrived in rows], LOG_DDL)


def _catalog(spark):
    return spark.createDataFrame([(10,)], "item_id bigint")


def test_a_row_dated_in_the_future_removes_no_other_row(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    batches = [
        [(1, "2014-12-14 09", dt.datetime(2014, 12, 14, 9, 20)),
         (9, "2015-12-14 09", dt.datetime(2014, 12, 14, 9, 30))],
        [(2, "2014-12-14 10", dt.datetime(2014, 12, 14, 10, 20))],
        [(3, "2014-12-14 11", dt.datetime(2014, 12, 14, 11, 20)),
         (4, "2014-12-12 11", dt.datetime(2014, 12, 14, 11, 20))],  # 48 hours late
    ]
    for number, rows in enumerate(batches):
        _log(spark, rows).coalesce(1).write.parquet(f"{landing}/part={number}")
        stream = counts.read_log_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        counts.run_hourly_counts_with_cutoff(stream, _catalog(spark), out, str(tmp_path / "state"))
    counted = counts.current_hourly_counts(spark, out)
    assert sorted(r["user_id"] for r in counted.collect()) == [1, 2, 3, 9]
    assert [r["user_id"] for r in counts.dropped_rows(spark, out).collect()] == [4]


def test_counted_and_dropped_rows_come_from_one_reading_of_the_log(spark, tmp_path):
    seen, out = spark.sparkContext.accumulator(0), str(tmp_path / "out")

    @F.udf("int")
    def code(value):
        seen.add(1)
        return value

    arrived = dt.datetime(2014, 12, 14, 10, 0)
    rows = [(1, "2014-12-14 09", arrived), (1, "2014-12-14 09", arrived), (2, "2014-12-13 09", arrived),  # 25 hours are on time
            (3, "2014-12-13 08", arrived), (3, "2014-12-13 08", arrived),  # late, twice
            (4, "2014-12-14 09", None), (None, "2014-12-14 09", arrived), (5, "2014-12-14", arrived)]
    _log(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landing")
    stream = counts.read_log_stream(spark, f"{tmp_path}/landing")
    stream = stream.withColumn("behavior_type", code.asNondeterministic()("behavior_type"))
    counts.run_hourly_counts_with_cutoff(stream, _catalog(spark), out, str(tmp_path / "state"))
    assert seen.value == len(rows)
    assert sorted((r["user_id"], r["type_1"]) for r in counts.current_hourly_counts(spark, out).collect()) == [(1, 2), (2, 1)]
    late = counts.dropped_rows(spark, out).select("user_id", "item_id", "behavior_type", "item_category", "time", "arrived_at", "event_time")
    assert [tuple(r) for r in late.collect()] == [(3, 10, 1, 1, "2014-12-13 08", arrived, dt.datetime(2014, 12, 13, 8))] * 2


def test_rows_added_to_a_merged_day_appear_after_the_next_run(spark, tmp_path):
    out, catalog = str(tmp_path / "merge"), _catalog(spark)
    first, second = dt.date(2014, 12, 14), dt.date(2014, 12, 15)
    rows = [(1, "2014-12-14 09", dt.datetime(2014, 12, 14, 9, 20))]
    assert incremental.merge_by_arrival_day(spark, _log(spark, rows), catalog, out) == [first]
    rows += [(2, "2014-12-14 10", dt.datetime(2014, 12, 14, 10, 20)),
             (1, "2014-12-14 11", dt.datetime(2014, 12, 15, 8, 0))]
    assert incremental.merge_by_arrival_day(spark, _log(spark, rows), catalog, out) == [first, second]
    assert incremental.closed_days(spark, out) == ["2014-12-14"]
    # Merging the open day once more counts nothing twice.
    assert incremental.merge_by_arrival_day(spark, _log(spark, rows), catalog, out) == [second]
    stored = incremental.stored_daily_counts(spark, out)
    totals = stored.groupBy("user_id").agg(F.sum("type_1").alias("browses")).collect()
    assert {r["user_id"]: r["browses"] for r in totals} == {1: 2, 2: 1}


def test_a_change_log_of_an_empty_batch_is_an_empty_table(spark, tmp_path):
    schema = "day date, k bigint, v bigint"
    log = changelog.ChangeLog(str(tmp_path / "versions"), ["day", "k"], ["v"], partition_by=["day"])
    log.write_batch(spark.createDataFrame([], schema), 0, schema)
    assert log.current(spark, schema).count() == 0


def test_only_exact_event_hours_are_read(spark):
    hour = dt.datetime(2014, 12, 14, 9)
    texts = {"2014-12-14 09": hour, " 2014-12-14 09": hour, "2014-12-14 09 \t": hour,
             "2014-12-14T09": None, "12014-2-14 09": None, " 2014-2-14 09": None, "2014-12-14 9 ": None, "2014-12-14 9": None,
             "+201-12-14 09": None, "2014-12-14 24": None, "2014-02-30 09": None, "2014-12-14 09\n": None,
             "2014-12-14 09:00": None, "2014-12-1é 09": None, "": None, None: None}
    read = spark.createDataFrame(list(enumerate(texts)), "n int, time string").select("n", event_hour("time").alias("hour"))
    assert [r["hour"] for r in sorted(read.collect())] == list(texts.values())


def test_the_span_of_a_log_parses_each_hour_once(spark):
    arrived = dt.datetime(2014, 12, 14, 9, 20)
    span = event_span(_log(spark, [(1, "2014-12-14 09", arrived), (2, "2014-12-12 23", arrived), (3, "soon", arrived)]))
    assert tuple(span.first()) == (dt.datetime(2014, 12, 12, 23), dt.datetime(2014, 12, 14, 9))
    plan = span._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "try_cast" in line.lower()]

"""Streaming daily counts, hourly counts with a late-arrival cutoff, and
trailing-day features revised as late rows arrive.

Every ``run_*`` function takes a streaming DataFrame of raw log rows (see
``read_log_stream``), the static catalog, an output folder and a checkpoint
folder, runs the query until the available input is processed (``availableNow``
trigger; pass ``trigger=None`` to keep it running) and returns the query.
The ``current_*`` functions read the published result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartcast.functions.timeparse import event_hour
from cartcast.operators.activity import COUNT_COLUMNS, type_count_aggs
from cartcast.operators.features import (FEATURE_COLUMNS, LOOKBACK_DAYS, PAIR_KEYS,
                                         candidate_rows)
from cartcast.operators.prepare import catalog_item_ids
from cartcast.plans.staging import path_exists
from cartcast.sources.tables import LOG_SCHEMA, bind
from cartcast.streaming.changelog import ChangeLog

DAILY_KEYS = ("time_day", "user_id", "item_id")
HOURLY_KEYS = ("time", "user_id", "item_id")
DAILY_SCHEMA = "time_day date, user_id bigint, item_id bigint, " + \
    ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
HOURLY_SCHEMA = "time timestamp_ntz, user_id bigint, item_id bigint, " + \
    ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
FEATURE_SCHEMA = "target_day date, user_id bigint, item_id bigint, " + \
    ", ".join(f"{c} bigint" for c in FEATURE_COLUMNS)


# Counts are kept for every key ever seen, so they are held on the executors' disks with a bounded cache, not in their heaps.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1000",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def log_stream_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{n} {t}" for n, t in LOG_SCHEMA))


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Raw log rows as they land in ``path``, bound to the declared types."""
    reader = spark.readStream.schema(log_stream_schema()).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bind(reader.load(path), LOG_SCHEMA)


def valid_stream_events(stream: DataFrame) -> DataFrame:
    """Valid streamed rows with the event hour."""
    return (stream.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .withColumn("event_time", event_hour("time"))
            .filter(F.col("event_time").isNotNull()))


def valid_catalog_events(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid streamed rows on catalog items, with the event hour.

    A stream-static left-semi join: the distinct catalog ids are the static
    side (AQE/broadcast decides by its measured size).
    """
    return valid_stream_events(stream).join(catalog_item_ids(catalog), "item_id", "left_semi")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for the queries started inside; the session's own ones come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(df_writer, checkpoint: str, trigger) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    with _settings(SparkSession.active(), STATE_STORE):
        return writer.start()


def _finish(query: StreamingQuery, trigger) -> StreamingQuery:
    if trigger == "availableNow":
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


# -- daily counts ----------------------------------------------------------------

def daily_changelog(out_dir: str) -> ChangeLog:
    """Daily-count versions, stored as ``batch_id=N/time_day=D`` so a reader that
    needs a few days prunes every other day's folders."""
    return ChangeLog(f"{out_dir.rstrip('/')}/daily_counts", DAILY_KEYS, COUNT_COLUMNS,
                     partition_by=["time_day"], combine=F.max)


def daily_parts(out_dir: str) -> ChangeLog:
    """Each micro-batch's own daily counts, stored like ``daily_changelog``; their sums are the totals."""
    return ChangeLog(f"{out_dir.rstrip('/')}/daily_parts", DAILY_KEYS, COUNT_COLUMNS, partition_by=["time_day"], combine=F.sum)


def _daily_counts(events: DataFrame) -> DataFrame:
    return (events.select("user_id", "item_id", "behavior_type",
                          F.to_date("event_time").alias("time_day"))
            .groupBy(*DAILY_KEYS).agg(*type_count_aggs()))


def run_daily_counts(stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                     trigger="availableNow") -> StreamingQuery:
    """Per-day counts for every user and catalog item; late rows revise their day.

    No watermark: a row counts whatever its delay, so the state keeps every
    (day, user, item) key.
    """
    log = daily_changelog(out_dir)
    writer = (_daily_counts(valid_catalog_events(stream, catalog)).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: log.write_batch(batch, batch_id,
                                                                    DAILY_SCHEMA)))
    return _finish(_start(writer, checkpoint, trigger), trigger)


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return daily_changelog(out_dir).current(spark, DAILY_SCHEMA)


# -- hourly counts with a late-arrival cutoff --------------------------------------

def hourly_parts(out_dir: str) -> ChangeLog:
    """Each micro-batch's own hourly counts; their sums are the totals."""
    return ChangeLog(f"{out_dir.rstrip('/')}/hourly/parts", HOURLY_KEYS, COUNT_COLUMNS, combine=F.sum)


def run_hourly_counts_with_cutoff(stream: DataFrame, catalog: DataFrame, out_dir: str,
                                  checkpoint: str, cutoff_hours: int = 25,
                                  trigger="availableNow") -> StreamingQuery:
    """Hourly counts of rows that arrive at most ``cutoff_hours`` after the start
    of their event hour; later rows are written to a ``dropped`` side table.

    The rule is applied per row from ``arrived_at`` alone.  There is no event-time
    watermark: one row dated in the future would move it ahead and make Spark drop
    good rows.  Each micro-batch is counted on its own and readers add the batches up, so no
    state is held for the keys; a batch that is repeated after a stop replaces its own counts
    and dropped rows.
    """
    counts_log = hourly_parts(out_dir)
    limit = F.col("event_time") + F.make_dt_interval(F.lit(0), F.lit(cutoff_hours))
    events = valid_stream_events(stream).filter(F.col("arrived_at").isNotNull())
    # Only late rows take all their columns through the join; the others are just counted.
    late = F.when(F.col("arrived_at") > limit, F.struct("*"))
    events = (events.select("user_id", "item_id", "behavior_type", F.col("event_time").alias("time"), late.alias("late"))
              .join(catalog_item_ids(catalog), "item_id", "left_semi"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)  # so that the log is read once for both tables
        try:
            (batch.filter(F.col("late").isNotNull()).select("late.*").write.mode("overwrite")
             .parquet(f"{_dropped_path(out_dir)}/batch_id={batch_id}"))
            on_time = batch.filter(F.col("late").isNull())
            counts_log.write_batch(on_time.groupBy(*HOURLY_KEYS).agg(*type_count_aggs()), batch_id, HOURLY_SCHEMA)
        finally:
            batch.unpersist()

    return _finish(_start(events.writeStream.foreachBatch(publish), f"{checkpoint}/hourly", trigger), trigger)


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return hourly_parts(out_dir).current(spark, HOURLY_SCHEMA)


def _dropped_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/hourly/dropped"


def dropped_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.option("basePath", _dropped_path(out_dir)).parquet(_dropped_path(out_dir))


# -- trailing-day features -----------------------------------------------------------

def revise_days(log: ChangeLog, path: str, schema: str, finish: Callable[[DataFrame], DataFrame],
                first_target: dt.date | None = None) -> Callable[[DataFrame, int], None]:
    """A batch handler that keeps one row per target day and candidate pair current in ``path``.

    Each micro-batch adds its daily counts to ``log``, then recomputes the
    candidate rows of every target day those days feed (d + 1 .. d + 3, none
    before ``first_target``) from the current counts of the days they need,
    passes them through ``finish`` and overwrites just those ``target_day`` partitions.
    """
    fields = StructType.fromDDL(schema).fields

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log.write_batch(batch, batch_id, DAILY_SCHEMA)
        # Read back what was written: using the batch again would count its rows a second time.
        days = [r["time_day"] for r in log.batch(spark, batch_id, DAILY_SCHEMA).select("time_day").distinct().collect()]
        targets = sorted({d + dt.timedelta(days=k) for d in days for k in range(1, LOOKBACK_DAYS + 1)
                          if first_target is None or d + dt.timedelta(days=k) >= first_target})
        if not targets:
            return
        first, last = targets[0], targets[-1]
        needed = log.current(spark, DAILY_SCHEMA).filter(
            F.col("time_day").between(F.lit(first - dt.timedelta(days=LOOKBACK_DAYS)),
                                      F.lit(last)))
        rows = finish(candidate_rows(needed, first, last).filter(F.col("target_day").isin(*targets)))
        # Overwrite only the recomputed days; a row of nulls clears a day without candidates.
        cleared = spark.createDataFrame([(t,) for t in targets], "target_day date").select(
            *[F.col(f.name) if f.name == "target_day" else F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
            F.lit(True).alias("_empty"))
        out = rows.select(*[f.name for f in fields], F.lit(False).alias("_empty")).unionByName(cleared)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("target_day").parquet(path))

    return publish


def current_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that ``revise_days`` keeps in ``path`` (an empty table before the first batch)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = StructType.fromDDL(schema).fieldNames()
    return spark.read.parquet(path).filter(~F.col("_empty")).select(*names)


def run_revised_days(stream: DataFrame, catalog: DataFrame, publish: Callable[[DataFrame, int], None],
                     checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Feed each micro-batch's own daily counts to a handler from ``revise_days`` over ``daily_parts``."""
    writer = valid_catalog_events(stream, catalog).writeStream.foreachBatch(
        lambda batch, batch_id: publish(_daily_counts(batch), batch_id))
    return _finish(_start(writer, f"{checkpoint}/daily_parts", trigger), trigger)


def run_daily_features(stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                       trigger="availableNow") -> StreamingQuery:
    """Candidate pairs and nine trailing features per target day, revised as rows land."""
    publish = revise_days(daily_parts(out_dir), f"{out_dir.rstrip('/')}/features", FEATURE_SCHEMA, lambda rows: rows)
    return run_revised_days(stream, catalog, publish, checkpoint, trigger)


def current_daily_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_days(spark, f"{out_dir.rstrip('/')}/features", FEATURE_SCHEMA)

"""Keeping daily counts current by merging the log one arrival day at a time.

Batches are the log rows of one calendar date of ``arrived_at``, oldest first.
A batch is merged into the stored table: the event days it touches are read,
its counts are added (existing keys are increased, new keys inserted), and just
these days are written anew, under ``versions/batch=<date>``.  Reading takes the
newest version of every event day and sums nothing.

A marker under ``_merged/<date>`` is written once a batch has committed.  A
restart skips marked days and redoes unmarked ones from the versions before
them, so no batch is skipped or counted twice.  The newest arrival day of the
log can still get rows, so its marker says ``.open`` and the next run merges it
again.

When several days are pending (catching up after a pause), consecutive days are
merged as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.activity import COUNT_COLUMNS, type_count_aggs
from cartcast.operators.prepare import restrict_to_catalog, with_event_time
from cartcast.plans.staging import path_exists
from cartcast.session import freeze
from cartcast.sources.stage import DAILY_COUNT_SCHEMA, write_daily_counts

# Ends the marker of a day that was the log's newest when it was merged.
OPEN = ".open"
KEYS = ("time_day", "user_id", "item_id")
SCHEMA = "time_day date, user_id bigint, item_id bigint, " + \
    ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)


def arrival_days(log: DataFrame) -> list:
    """Distinct arrival dates, oldest first (bounded by the calendar span)."""
    rows = log.select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def marker_path(out_dir: str, day, is_open: bool = False) -> str:
    return f"{out_dir.rstrip('/')}/_merged/{day.isoformat()}{OPEN if is_open else ''}"


def _markers(spark: SparkSession, out_dir: str) -> list[str]:
    root, fs = _fs_path(spark, f"{out_dir.rstrip('/')}/_merged")
    if not fs.exists(root):
        return []
    return [s.getPath().getName() for s in fs.listStatus(root)]


def merged_days(spark: SparkSession, out_dir: str) -> list[str]:
    """Arrival days whose merge has committed, open or closed, as ISO dates."""
    return sorted({name.removesuffix(OPEN) for name in _markers(spark, out_dir)})


def closed_days(spark: SparkSession, out_dir: str) -> list[str]:
    """Merged arrival days that can get no more rows, as ISO dates."""
    return sorted(name for name in _markers(spark, out_dir) if not name.endswith(OPEN))


def _mark_merged(spark: SparkSession, out_dir: str, day, is_open: bool) -> None:
    path, fs = _fs_path(spark, marker_path(out_dir, day, is_open))
    fs.create(path, True).close()


def day_versions(spark: SparkSession, out_dir: str, before: str | None = None) -> dict[str, str]:
    """The folder with the newest committed version of every event day, of batches ``before`` a date."""
    root = f"{out_dir.rstrip('/')}/versions"
    newest = {}
    for label in merged_days(spark, out_dir):  # ascending
        folder = f"{root}/batch={label}"
        if (before is None or label < before) and path_exists(spark, f"{folder}/_SUCCESS"):
            path, fs = _fs_path(spark, folder)
            newest |= {s.getPath().getName(): f"{folder}/{s.getPath().getName()}"
                       for s in fs.listStatus(path) if s.isDirectory()}
    return newest


def _read_versions(spark: SparkSession, out_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    stored = spark.read.schema(DAILY_COUNT_SCHEMA).option("basePath", f"{out_dir.rstrip('/')}/versions")
    return stored.parquet(*folders).select(*KEYS, *COUNT_COLUMNS)


def merge_batches(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str,
                  days, open_day=None) -> None:
    """Merge the given arrival days as one batch; ``open_day`` can still get rows.

    The days are marked merged only after the job has committed, so a failure leaves
    them all pending.
    """
    days = sorted(days)
    keyed = (log.filter(F.to_date("arrived_at").isin(*days)).select("user_id", "item_id", "behavior_type", "time")
             .filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))
    events = with_event_time(keyed).filter(F.col("event_time").isNotNull())
    counts = (events.groupBy(F.to_date("event_time").alias("time_day"), "user_id", "item_id").agg(*type_count_aggs()))
    # Counted before items are looked up, so a popular item's rows are combined first.
    counts = freeze(restrict_to_catalog(counts, catalog).select(*KEYS, *COUNT_COLUMNS))
    touched = {f"time_day={r['time_day'].isoformat()}" for r in counts.select("time_day").distinct().collect()}
    earlier = day_versions(spark, out_dir, before=days[0].isoformat())
    stored = _read_versions(spark, out_dir, [earlier[day] for day in sorted(touched & set(earlier))])
    merged = counts.unionByName(stored).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    write_daily_counts(merged, f"{out_dir.rstrip('/')}/versions/batch={days[-1].isoformat()}")
    for day in days:
        _mark_merged(spark, out_dir, day, is_open=day == open_day)


def merge_by_arrival_day(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str,
                         max_batches: int | None = None, days_per_job: int = 8) -> list:
    """Merge every arrival day not merged as closed, oldest first; returns the days merged now.

    When several days are pending, up to ``days_per_job`` consecutive days are merged
    as one batch instead of one scan each; the newest day, which can still get rows, is
    a batch of its own.  ``max_batches`` stops after that many new days (a later run resumes).
    """
    done = set(closed_days(spark, out_dir))
    days = arrival_days(log)
    pending = [d for d in days if d.isoformat() not in done]
    if max_batches is not None:
        pending = pending[:max_batches]
    closing = [d for d in pending if d != days[-1]]
    batches = [closing[start:start + days_per_job] for start in range(0, len(closing), days_per_job)]
    for batch in batches + [[d] for d in pending if d == days[-1]]:
        merge_batches(spark, log, catalog, out_dir, batch, open_day=days[-1])
    return pending


def stored_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as merged so far."""
    return _read_versions(spark, out_dir, sorted(day_versions(spark, out_dir).values()))

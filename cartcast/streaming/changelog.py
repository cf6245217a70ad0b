"""An append-only table of row versions written by micro-batches.

A stateful aggregation in ``update`` mode emits, per micro-batch, the new
totals of every key that changed.  Each batch's rows are written to their
own ``batch_id=N`` folder in overwrite mode, so replaying a batch after a
failure rewrites the same folder (idempotent, exactly-once).  The current
table is, per key, the row from the highest batch id: a grouped ``max_by``,
computed in parallel with no single-task step.  A log may instead combine
the values of all batches: totals that only grow by their maximum, counts of
each batch's own rows by their sum.  Neither needs sorted rows.

Every ``compact_every`` batches the current table is written once as a
snapshot (``<path>_snapshots/upto=N``).  Readers combine the newest
committed snapshot with only the batch folders after it (pruned by
``batch_id``), so reading stays proportional to recent changes rather than
to the whole history.  Batch folders are kept; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.plans.staging import path_exists


def _list_numbered(spark: SparkSession, folder: str, prefix: str, need_success: bool) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if need_success and not fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                continue
            found.append(int(name[len(prefix):]))
    return sorted(found)


class ChangeLog:
    def __init__(self, path: str, keys, values, partition_by=None, compact_every: int = 20,
                 combine: Callable[[str], Column] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.partition_by = list(partition_by or [])
        self.compact_every = compact_every
        self.combine = combine  # makes one value of all versions; by default the latest counts

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}_snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int, schema: str | None = None) -> None:
        writer = batch.select(*self.keys, *self.values).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")
        if schema and self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, schema, batch_id)

    def batch(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The row versions that one batch has written."""
        return spark.read.schema(schema).parquet(f"{self.path}/batch_id={batch_id}")

    def latest_snapshot(self, spark: SparkSession) -> int | None:
        done = _list_numbered(spark, self.snapshot_root, "upto=", need_success=True)
        return done[-1] if done else None

    def compact(self, spark: SparkSession, schema: str, upto: int) -> None:
        """Write the current table as of batch ``upto`` as a snapshot."""
        rows = self._current_until(spark, schema, upto)
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.snapshot_root}/upto={upto}")

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def versions(self, spark: SparkSession, schema: str) -> DataFrame:
        """All row versions; the schema is given because batches can be empty."""
        return (spark.read.schema(f"{schema}, batch_id bigint").option("basePath", self.path)
                .parquet(self.path))

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The latest version of every key (an empty table before the first batch)."""
        return self._current_until(spark, schema, None)

    def _current_until(self, spark: SparkSession, schema: str, upto: int | None) -> DataFrame:
        if not self.exists(spark):
            return spark.createDataFrame([], schema)
        snap = self.latest_snapshot(spark)
        if snap is not None and upto is not None and snap >= upto:  # a repeated batch writes its snapshot again
            snap = None
        versions = self.versions(spark, schema)
        if upto is not None:
            versions = versions.filter(F.col("batch_id") <= F.lit(upto))
        columns = [*self.keys, *self.values]
        if snap is not None:
            base = (spark.read.parquet(f"{self.snapshot_root}/upto={snap}")
                    .select(*columns).withColumn("batch_id", F.lit(snap)))
            versions = (versions.filter(F.col("batch_id") > F.lit(snap))
                        .select(*columns, "batch_id").unionByName(base))
        if self.combine:
            return versions.groupBy(*self.keys).agg(*[self.combine(v).alias(v) for v in self.values])
        latest = F.max_by(F.struct(*[F.col(v) for v in self.values]), F.col("batch_id"))
        return (versions.groupBy(*self.keys).agg(latest.alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values]))

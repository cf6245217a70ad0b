"""Session settings and shared storage locations.

Jobs that write intermediate tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; callers (command line, tests) set it when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes
# (a broadcast only happens when the measured side is under the threshold),
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cartcast",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a shared folder (set it on the session or pass an explicit path)")
    return root


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: ``spark.checkpoint.dir`` when set,
    otherwise the session's warehouse folder (also shared on a cluster)."""
    root = checkpoint_root(spark, required=False)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path under ``base`` or the shared work folder."""
    root = (base or work_root(spark)).rstrip("/")
    return f"{root}/cartcast/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's rows and partitioning for reuse.

    With ``spark.checkpoint.dir`` set this is a reliable checkpoint: the rows
    are written to the shared folder and lineage is cut, so a lost executor
    cannot change them.  Without it the rows are persisted in memory and on
    disk (recomputed from lineage if lost).
    """
    if checkpoint_root(spark=df.sparkSession, required=False):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)

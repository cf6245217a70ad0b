"""Writing and re-reading intermediate (stage) tables and the forecast file.

* Stage tables are written in overwrite mode, so a rerun replaces, never
  appends to, earlier output.
* Daily counts are stored partitioned by ``time_day`` so feature jobs read
  only the days they need (partition pruning).
* CSV stage files may start with an unnamed row-index column; they are read
  by header name and cast, never bound by position.
* The forecast is a UTF-8 CSV with header ``user_id,item_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from cartcast.operators.ordering import with_position

DAILY_COUNT_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("type_1", LongType()),
    StructField("type_2", LongType()),
    StructField("type_3", LongType()),
    StructField("type_4", LongType()),
    StructField("time_day", DateType()),
])
DAILY_COUNT_COLUMNS = ("time_day", "user_id", "item_id", "type_1", "type_2", "type_3", "type_4")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace everything at ``path`` with ``df`` (static overwrite, so the commit
    leaves a ``_SUCCESS`` marker at the root even for partitioned tables)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` and read it back; a partitioned one is dealt by it and the pair."""
    if partition_by:
        write_table(df.repartitionByRange(partition_by, "user_id", "item_id"), path, partition_by=[partition_by])
    else:
        write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_daily_counts(daily: DataFrame, path: str) -> None:
    """Daily counts as Parquet, one folder per day.

    Rows are range-partitioned by (day, user, item) first: each task writes
    one contiguous slice, so a day is spread over several similar-sized,
    key-sorted files instead of one file per task and day.
    """
    ranged = daily.repartitionByRange("time_day", "user_id", "item_id")
    write_table(ranged, path, partition_by=["time_day"])


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Daily counts with declared types; the day comes back as a DATE partition column."""
    return spark.read.schema(DAILY_COUNT_SCHEMA).parquet(path).select(*DAILY_COUNT_COLUMNS)


def write_indexed_csv(df: DataFrame, path: str, order) -> None:
    """CSV with a header whose first field is empty, then a row index 0, 1, 2, ...

    The index follows ``order``; it is numbered without a single-partition
    window (see ``cartcast.operators.ordering``).
    """
    indexed = with_position(df, [F.col(c).asc() for c in order], "_position")
    out = indexed.select((F.col("_position") - F.lit(1)).alias(""), *df.columns)
    out.write.mode("overwrite").csv(path, header=True)


def read_stage_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a stage CSV by header name, dropping unnamed (index) columns and
    casting each named column to its declared type."""
    raw = spark.read.csv(path, header=True, inferSchema=False)
    return raw.select(*[F.col(f"`{name}`").cast(t).alias(name) for name, t in types.items()])


def write_pairs_csv(pairs: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with header ``user_id,item_id`` and no index (header written even if empty)."""
    out = pairs.select(F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("encoding", "UTF-8").csv(path, header=True)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_stage_csv(spark, path, {"user_id": "bigint", "item_id": "bigint"})


def training_types(columns) -> dict[str, str]:
    """Declared types of a feature table: counts BIGINT, labels DOUBLE."""
    return {c: ("double" if c == "labels" else "bigint") for c in columns}

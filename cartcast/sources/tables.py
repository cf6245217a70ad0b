"""Input tables bound by column name into declared types.

Inputs may carry extra columns; they are ignored.  Binding is always by name
and then cast, never by position, so a leading row-index column or a
reordered file can never be read as ``user_id``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of the behaviour log, in the log's column order.
LOG_SCHEMA = (
    ("user_id", "bigint"),
    ("item_id", "bigint"),
    ("behavior_type", "int"),
    ("user_geohash", "string"),
    ("item_category", "bigint"),
    ("time", "string"),
    ("arrived_at", "timestamp_ntz"),
)
# The four columns the forecasting work reads from the log.
LOADED_LOG_COLUMNS = ("user_id", "item_id", "behavior_type", "time")
CATALOG_SCHEMA = (("item_id", "bigint"), ("item_geohash", "string"), ("item_category", "bigint"))
ALLOWLIST_SCHEMA = (("user_id", "bigint"),)


def bind(df: DataFrame, schema, columns=None) -> DataFrame:
    """Select ``columns`` (default: all of ``schema``) by name, cast to declared types."""
    wanted = columns or [name for name, _ in schema]
    types = dict(schema)
    return df.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name in wanted])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows as stored.  CSV files have a header; text fields may be quoted and then hold commas,
    doubled quotes and line breaks, so a file is read by one task: large tables need many files."""
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    return spark.read.format(fmt).load(path)


def read_behavior_log(spark: SparkSession, path: str, columns=None, fmt: str = "parquet") -> DataFrame:
    """The behaviour log with declared types; CSV input must have a header."""
    raw = read_table(spark, path, fmt)
    return bind(raw, LOG_SCHEMA, columns)


def read_item_catalog(spark: SparkSession, path: str, columns=("item_id",), fmt: str = "parquet") -> DataFrame:
    """Catalog rows (by default only ``item_id``); repeats and exact copies kept."""
    raw = read_table(spark, path, fmt)
    return bind(raw, CATALOG_SCHEMA, list(columns) if columns else None)


def read_allowlist(spark: SparkSession, path: str, fmt: str = "parquet",
                   distinct: bool = False) -> DataFrame:
    """Users whose forecasts are wanted.

    Semi joins do not need distinct ids, so de-duplication (a shuffle) is
    only done when asked for.
    """
    raw = read_table(spark, path, fmt)
    ids = bind(raw, ALLOWLIST_SCHEMA).filter(F.col("user_id").isNotNull())
    return ids.distinct() if distinct else ids


def allowlist_from_ids(spark: SparkSession, ids) -> DataFrame:
    """An allowlist from a caller's id list (for small, hand-written lists)."""
    return spark.createDataFrame([(int(i),) for i in ids], "user_id bigint").distinct()


@dataclass(frozen=True)
class ShopTables:
    """Paths of the three inputs of the forecasting jobs."""

    behavior_log: str
    item_catalog: str
    user_allowlist: str
    fmt: str = "parquet"

    @property
    def paths(self) -> list[str]:
        return [self.behavior_log, self.item_catalog, self.user_allowlist]

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> "ShopTables":
        """The conventional layout: ``<folder>/<table>.<fmt>``."""
        base = os.fspath(folder).rstrip("/")
        return cls(f"{base}/behavior_log.{fmt}", f"{base}/item_catalog.{fmt}",
                   f"{base}/user_allowlist.{fmt}", fmt)

    def log(self, spark: SparkSession, columns=None) -> DataFrame:
        return read_behavior_log(spark, self.behavior_log, columns, self.fmt)

    def catalog(self, spark: SparkSession, columns=("item_id",)) -> DataFrame:
        return read_item_catalog(spark, self.item_catalog, columns, self.fmt)

    def allowlist(self, spark: SparkSession, distinct: bool = False) -> DataFrame:
        return read_allowlist(spark, self.user_allowlist, self.fmt, distinct)

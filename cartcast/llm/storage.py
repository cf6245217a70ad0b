"""Intermediate tables of the corpus jobs, in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartcast.session import fresh_location


def freeze(df: DataFrame) -> DataFrame:
    """Write the rows once under ``spark.checkpoint.dir`` and read them from there, so that
    nothing before is computed again, also when an executor is lost."""
    spark = df.sparkSession
    path = fresh_location(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

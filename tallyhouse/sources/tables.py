"""Read Parquet tables stored in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``, a file or directory, using its stored schema."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")

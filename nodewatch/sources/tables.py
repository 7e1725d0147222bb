"""Read the Parquet tables of a data folder by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Row count of a table, answered from Parquet footers."""
    return read_table(spark, data_dir, name).count()

"""Uploaded labelled tables: headered CSV files with inferred column types."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_CSV = re.compile(r".+\.csv$", re.IGNORECASE)


def allowed_file(filename: str) -> bool:
    """Uploads must end in .csv, in any letter case."""
    return bool(_CSV.match(filename))


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV files below ``path`` (only names ending in .csv, any case) with inferred types."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with headered CSV, no index column; one folder per ``partition_by`` value."""
    writer = df.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)

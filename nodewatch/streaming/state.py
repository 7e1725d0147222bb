"""Batch-id keyed state tables for foreachBatch jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nodewatch.sources import files


def committed_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with committed state under ``path`` (folders ``batch_id=<n>`` holding ``_SUCCESS``)."""
    ids = []
    for name in files.child_dirs(spark, path):
        if name.startswith("batch_id=") and files.exists(spark, os.path.join(path, name, "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """State written by the latest committed batch before ``batch_id`` (empty if none)."""
    earlier = [i for i in committed_ids(spark, path) if i < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"batch_id={earlier[-1]}"))


def read_all_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Union of outputs of every committed batch before ``batch_id``."""
    earlier = [i for i in committed_ids(spark, path) if i < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(path, f"batch_id={i}") for i in earlier]
    return spark.read.schema(schema).parquet(*paths)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the output of one batch id."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_outputs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything committed under ``path``."""
    ids = committed_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, f"batch_id={i}") for i in ids])


def latest_batch(spark: SparkSession, path: str) -> int | None:
    ids = committed_ids(spark, path)
    return ids[-1] if ids else None


__all__ = ["committed_ids", "read_before", "read_all_before", "write_batch", "read_outputs", "latest_batch"]

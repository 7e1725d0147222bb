"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "nodewatch",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for the library's jobs.

    AQE stays on so small aggregates coalesce and skewed joins split at run
    time; the session time zone is UTC because every timestamp in the data
    model is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is.  A local session without it (as in tests) gets a fresh folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="nodewatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder (``spark.checkpoint.dir``), stable across sessions.

    Falls back to this session's checkpoint folder when the setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured if configured else ensure_checkpoint_dir(spark)


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder for one job's outputs.

    Used for models, leaderboards and buffers written by registered queries
    that take no explicit output path.
    """
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "nodewatch", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def written(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back; ``by`` names a column to partition it by.

    Later steps then start from files that every executor can read: a lost
    executor never repeats the work above this point, and Spark's driver does not
    keep that work's plan with each query that follows.  The files are deleted
    when the application ends.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)

"""Streams equal batches: count-window metrics over split, restarted and replayed micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from nodewatch.plans import quality
from nodewatch.streaming import windows


def _split_table(spark, src_dir, parts):
    """Copy predictions into ``parts`` files ordered by pred_id, one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="nw-stream-src-")
    preds = spark.read.parquet(os.path.join(src_dir, "predictions.parquet"))
    bounds = preds.agg(F.min("pred_id"), F.max("pred_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = preds.where((F.col("pred_id") >= lo + i * step) & (F.col("pred_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}"))
    return folder, preds.schema


def _run(spark, src, schema, root, size, keys, max_files):
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", "true").parquet(src))
    q = windows.start(stream, root, size, keys)
    q.awaitTermination()


@pytest.mark.parametrize("keys", [(), ("clientId",)])
def test_stream_equals_batch_across_restart(spark, sf001, keys):
    src, schema = _split_table(spark, sf001, 7)
    root = tempfile.mkdtemp(prefix="nw-stream-out-")
    size = quality.window_size_for(spark.read.parquet(os.path.join(sf001, "predictions.parquet")))
    _run(spark, src, schema, root, size, list(keys), 3)
    # A second start resumes from the checkpoint and finds nothing new.
    _run(spark, src, schema, root, size, list(keys), 2)
    got = windows.emitted_windows(spark, root, list(keys)).drop("rows")
    if keys:
        want = quality.client_window_quality_metrics(spark, sf001)
    else:
        want = quality.window_quality_metrics(spark, sf001)
    cols = want.columns
    g = sorted(tuple(r) for r in got.select(*cols).collect())
    w = sorted(tuple(r) for r in want.collect())
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:-4] == b[:-4]
        assert a[-4:] == pytest.approx(b[-4:])


def test_replayed_batch_is_idempotent(spark, sf001):
    preds = spark.read.parquet(os.path.join(sf001, "predictions.parquet"))
    root = tempfile.mkdtemp(prefix="nw-stream-replay-")
    first = preds.where("pred_id <= 2000")
    second = preds.where("pred_id > 2000")
    windows.process_batch(first, 0, root, 50)
    windows.process_batch(second, 1, root, 50)
    windows.process_batch(second, 1, root, 50)
    got = windows.emitted_windows(spark, root).count()
    assert got == quality.window_quality_metrics(spark, sf001, 50).count()

"""Training-buffer and archive streams equal their batch jobs across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from nodewatch.plans import archive as AP
from nodewatch.plans import messages as MP
from nodewatch.streaming import jobs


def _split_messages(spark, src_dir, parts):
    folder = tempfile.mkdtemp(prefix="nw-msg-src-")
    msgs = spark.read.parquet(os.path.join(src_dir, "sensor_messages.parquet"))
    hi = msgs.agg(F.max("offset_id")).first()[0]
    step = hi // parts + 1
    for i in range(parts):
        chunk = msgs.where((F.col("offset_id") > i * step) & (F.col("offset_id") <= (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder, msgs.schema


def _stream(spark, src, schema, root, body, max_files):
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option(
        "recursiveFileLookup", "true").parquet(src)
    jobs.start(s, root, body).awaitTermination()


def test_training_buffer_stream_equals_batch(spark, sf001):
    src, schema = _split_messages(spark, sf001, 6)
    root = tempfile.mkdtemp(prefix="nw-buf-")
    size = 50
    config = MP._race_names(spark.read.parquet(os.path.join(sf001, "feature_sets.parquet")))
    calls = []

    def body(df, bid):
        jobs.process_training_batch(df, bid, root, config, size, train=lambda buf: calls.append(buf.count()))

    _stream(spark, src, schema, root, body, 2)
    _stream(spark, src, schema, root, body, 2)
    got = jobs.buffer_rows(spark, root, size)
    want = MP.training_buffer(spark, sf001, size)
    cols = ["ordinal", "offset_id", "label", "trained"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    assert calls == [size]


def test_archive_stream_equals_batch(spark, sf001):
    src, schema = _split_messages(spark, sf001, 5)
    root = tempfile.mkdtemp(prefix="nw-arch-")
    catalogue = spark.read.parquet(os.path.join(sf001, "archive_columns.parquet"))

    def body(df, bid):
        jobs.process_archive_batch(df, bid, root, catalogue)

    _stream(spark, src, schema, root, body, 2)
    got = jobs.archive_table(spark, root)
    want = AP.archive_sensor_messages(spark, sf001)
    cols = ["id", "offset_id", "topic", "client_id"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    evolved = {r["column_name"] for r in AP.evolve_archive_columns(spark, sf001).collect()}
    assert evolved <= set(got.columns)
    snr = got.where(F.col("data").contains('"snr"')).select("snr").first()
    assert snr is not None and snr["snr"] is not None


def test_drift_stream_equals_batch(spark, sf001):
    from nodewatch.plans import streams
    from nodewatch.streaming import drift

    src, schema = _split_messages(spark, sf001, 4)
    root = tempfile.mkdtemp(prefix="nw-drift-")
    fsets = spark.read.parquet(os.path.join(sf001, "feature_sets.parquet"))

    def body(df, bid):
        drift.process_drift_batch(df, bid, root, fsets)

    _stream(spark, src, schema, root, body, 1)
    got = drift.alarms(spark, root).select("topic", "feature", "offset_id").collect()
    want = streams.detect_drift(spark, sf001).select("topic", "feature", "offset_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_topic_buffer_stream_equals_batch(spark, sf001):
    src, schema = _split_messages(spark, sf001, 5)
    root = tempfile.mkdtemp(prefix="nw-tbuf-")
    fsets = spark.read.parquet(os.path.join(sf001, "feature_sets.parquet"))
    trained = []

    def body(df, bid):
        jobs.process_topic_buffers_batch(df, bid, root, fsets, 50, train=lambda t, buf: trained.append(t))

    _stream(spark, src, schema, root, body, 2)
    got = jobs.state.read_outputs(spark, os.path.join(root, "buffers"), jobs.TOPIC_BUFFER_SCHEMA)
    want = MP.topic_training_buffers(spark, sf001, 50)
    cols = ["topic", "ordinal", "offset_id", "config_id"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert sorted(trained) == sorted(r["topic"] for r in want.groupBy("topic").count().where("count = 50").collect())

"""The topic log: offsets by partition, exact restarts and writers that commit at once."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nodewatch.sources import topiclog


@pytest.fixture(autouse=True)
def known_format(spark):
    topiclog.register(spark)


def records(spark, rows):
    """Made-up records from (topic, partition, value)."""
    return spark.createDataFrame([(t, p, None, v) for t, p, v in rows], "topic string, partition_no int, msg_key string, msg_value string") \
        .withColumn("event_time", F.lit("2026-03-01 10:00:00").cast("timestamp"))


def append(df, log):
    df.write.format("topiclog").mode("append").save(log)


def test_partitions_that_share_offsets_keep_their_records_apart(spark, scratch):
    append(records(spark, [("a", 0, "x"), ("a", 1, "y"), ("b", 0, None), ("a", 0, "")]).coalesce(1), scratch)
    append(records(spark, [("a", 1, "z")]), scratch)
    rows = spark.read.format("topiclog").load(scratch).collect()
    assert {(r.topic, r.partition_no, r.partition_offset): r.msg_value for r in rows} == {
        ("a", 0, 0): "x", ("a", 0, 1): "", ("a", 1, 0): "y", ("a", 1, 1): "z", ("b", 0, 0): None}
    assert sorted(r.offset_id for r in rows) == list(range(5))
    assert max(rows, key=lambda r: r.offset_id).msg_value == "z"
    assert str(rows[0].event_time) == str(spark.sql("SELECT timestamp '2026-03-01 10:00:00'").first()[0])


def test_an_empty_log_has_no_records(spark, scratch):
    assert spark.read.format("topiclog").load(os.path.join(scratch, "none")).count() == 0
    append(records(spark, [("a", 0, "x")]).where("false"), scratch)
    assert spark.read.format("topiclog").load(scratch).count() == 0


def test_a_record_without_topic_stops_the_write(spark, scratch):
    with pytest.raises(PySparkException):
        append(records(spark, [("a", 0, "x"), (None, 0, "y")]), scratch)
    assert spark.read.format("topiclog").load(scratch).count() == 0


def test_writers_at_once_claim_offsets_of_their_own(spark, scratch):
    def write(writer):
        append(records(spark, [("a", 0, f"{writer}-{i}") for i in range(5)]), scratch)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(6)))
    rows = spark.read.format("topiclog").load(scratch).collect()
    assert sorted(r.partition_offset for r in rows) == sorted(r.offset_id for r in rows) == list(range(30))
    assert len({r.msg_value for r in rows}) == 30


def test_whole_table_through_the_log(spark, sf0001, scratch):
    given = spark.read.parquet(os.path.join(sf0001, "sensor_messages.parquet"))
    append(topiclog.keyed(given), scratch)
    back = spark.read.format("topiclog").load(scratch)
    columns = ["topic", "msg_key", "msg_value", "event_time"]
    assert back.select(columns).exceptAll(given.select(columns)).count() == 0
    assert back.count() == back.select("offset_id").distinct().count() == given.count()
    spread = back.where("msg_key is not null").groupBy("topic", "msg_key").agg(F.countDistinct("partition_no").alias("n"))
    assert spread.where("n > 1").count() == 0

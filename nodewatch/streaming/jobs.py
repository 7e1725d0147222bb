"""Streaming forms of the training-buffer, archive and scoring jobs.

Each ``process_*`` function is a foreachBatch body.  Outputs and state are
written per batch id and only earlier batch ids are read, so after a restart
the query resumes from its checkpoint, and a replayed batch rewrites the same
rows instead of adding to them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.operators import archive as A
from nodewatch.operators import messages as M
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.streaming import state

BUFFER_SCHEMA = "ordinal bigint, offset_id bigint, features array<double>, label int"
ARCHIVE_KEYS = "offset_id bigint, id bigint"
COLUMNS_SCHEMA = "column_name string, first_offset bigint, first_seen_as string"


def process_training_batch(batch: DataFrame, batch_id: int, root: str, config: tuple[int, list[str]] | None,
                           size: int, train: Callable[[DataFrame], None] | None = None,
                           pattern: str = "^sensor_train_") -> None:
    """Forward processed records, extend the buffer to ``size`` and train once when it first fills."""
    spark = batch.sparkSession
    records = batch.where(F.col("topic").rlike(pattern))
    objs = M.object_records(records)
    state.write_batch(objs.select("offset_id", M.mark_processed(F.col("msg_value")).alias("value")),
                      os.path.join(root, "processed"), batch_id)
    buffer_path = os.path.join(root, "buffer")
    prior = state.read_all_before(spark, buffer_path, batch_id, BUFFER_SCHEMA).count()
    if config is None or prior >= size:
        state.write_batch(spark.createDataFrame([], BUFFER_SCHEMA), buffer_path, batch_id)
        return
    config_id, names = config
    vectors = objs.select("offset_id", M.feature_vector_literal(F.col("_doc"), names).alias("features"),
                          M.label_of(F.col("_doc")).alias("label"))
    numbered = with_ordinal(vectors, ["offset_id"], name="_pos", buckets=1)
    added = numbered.where(F.col("_pos") <= size - prior).select(
        (F.col("_pos") + F.lit(prior)).alias("ordinal"), "offset_id", "features", "label")
    state.write_batch(added, buffer_path, batch_id)
    trained_path = os.path.join(root, "trained")
    already = [i for i in state.committed_ids(spark, trained_path) if i < batch_id]
    if not already and prior + added.count() >= size:
        if train is not None:
            train(state.read_outputs(spark, buffer_path, BUFFER_SCHEMA))
        state.write_batch(spark.createDataFrame([(batch_id,)], "batch bigint"), trained_path, batch_id)


def process_quarantine_batch(batch: DataFrame, batch_id: int, root: str, set_aside: Callable[[DataFrame], DataFrame]) -> None:
    """Write what ``set_aside`` finds in a batch to the quarantine table below ``root``, once however often the batch is replayed."""
    state.write_batch(set_aside(batch), root, batch_id)


def buffer_rows(spark: SparkSession, root: str, size: int) -> DataFrame:
    """The buffer as written by the stream, with the trained flag."""
    rows = state.read_outputs(spark, os.path.join(root, "buffer"), BUFFER_SCHEMA)
    full = rows.count() >= size
    return rows.withColumn("trained", F.lit(full))


def process_archive_batch(batch: DataFrame, batch_id: int, root: str, catalogue: DataFrame,
                          pattern: str = "^sensor_(train|pred)_") -> None:
    """Archive usable records with continuing ids, quarantine the rest, evolve and fill columns."""
    spark = batch.sparkSession
    classified = A.classify(batch.where(F.col("topic").rlike(pattern))).cache()
    state.write_batch(classified.where(F.col("reason").isNotNull()).select("offset_id", "topic", "reason"),
                      os.path.join(root, "quarantine"), batch_id)
    rows = A.archive_rows(classified)
    prior = state.read_all_before(spark, os.path.join(root, "archive"), batch_id, ARCHIVE_KEYS).count()
    numbered = with_ordinal(rows, ["offset_id"], name="_pos", buckets=1).withColumn(
        "id", F.col("_pos") + F.lit(prior)).drop("_pos")
    known = state.read_all_before(spark, os.path.join(root, "columns"), batch_id, COLUMNS_SCHEMA)
    existing = catalogue.select("column_name").unionByName(known.select("column_name"))
    fresh = A.new_columns(numbered.select("offset_id", "data"), existing)
    state.write_batch(fresh, os.path.join(root, "columns"), batch_id)
    base = {"id", "client_id", "data", "received_at"}
    catalogued = [r["column_name"] for r in catalogue.select("column_name").collect()]
    evolved = [c for c in catalogued if c not in base]
    evolved += [r["column_name"] for r in known.unionByName(fresh).select("column_name").collect()]
    filled = A.fill_columns(numbered.select("id", "offset_id", "topic", "client_id", "data", "received_at"),
                            sorted(evolved))
    state.write_batch(filled, os.path.join(root, "archive"), batch_id)
    classified.unpersist()


def archive_table(spark: SparkSession, root: str) -> DataFrame:
    """The archive as written by the stream (evolved columns merged across batches)."""
    path = os.path.join(root, "archive")
    ids = state.committed_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], "id bigint, offset_id bigint, topic string, client_id string, "
                                         "data string, received_at timestamp")
    return spark.read.option("mergeSchema", "true").parquet(*[os.path.join(path, f"batch_id={i}") for i in ids])


def process_scoring_batch(batch: DataFrame, batch_id: int, root: str, model, names: list[str],
                          pattern: str = "^sensor_pred_") -> None:
    """Score prediction-topic records with a model fixed at start; quarantine unparsable ones."""
    from nodewatch.plans.models import score_records

    records = batch.where(F.col("topic").rlike(pattern))
    doc = M.object_records(records).select("offset_id")
    bad = records.join(doc, "offset_id", "left_anti").select("offset_id", "topic", F.lit("unparsable").alias("reason"))
    state.write_batch(bad, os.path.join(root, "quarantine"), batch_id)
    state.write_batch(score_records(records, model, names), os.path.join(root, "predicted"), batch_id)


def start(stream: DataFrame, root: str, body: Callable[[DataFrame, int], None], trigger: dict | None = None):
    """Start a foreachBatch query with its checkpoint under ``root``."""
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", os.path.join(root, "checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


TOPIC_BUFFER_SCHEMA = "topic string, ordinal bigint, offset_id bigint, config_id bigint, features array<double>, label int"


def process_topic_buffers_batch(batch: DataFrame, batch_id: int, root: str, feature_sets: DataFrame, size: int,
                                train: Callable[[str, DataFrame], None] | None = None) -> None:
    """Extend each selector topic's buffer with this batch's marked records; train a topic once when it fills."""
    from nodewatch.plans.messages import attach_latest, topic_buffers_of

    spark = batch.sparkSession
    path = os.path.join(root, "buffers")
    prior = state.read_all_before(spark, path, batch_id, TOPIC_BUFFER_SCHEMA)
    counts = {r["topic"]: r["count"] for r in prior.groupBy("topic").count().collect()}
    fresh = topic_buffers_of(attach_latest(batch, feature_sets), size)
    offsets = spark.createDataFrame(list(counts.items()) or [("", 0)], "topic string, _prior bigint")
    added = fresh.join(F.broadcast(offsets), "topic", "left").withColumn(
        "ordinal", F.col("ordinal") + F.coalesce("_prior", F.lit(0))
    ).where(F.col("ordinal") <= size).drop("_prior")
    state.write_batch(added.select("topic", "ordinal", "offset_id", "config_id", "features", "label"), path, batch_id)
    done_path = os.path.join(root, "trained")
    trained_before = state.read_all_before(spark, done_path, batch_id, "topic string")
    already = {r["topic"] for r in trained_before.collect()}
    totals = state.read_outputs(spark, path, TOPIC_BUFFER_SCHEMA).groupBy("topic").count().collect()
    newly = [r["topic"] for r in totals if r["count"] >= size and r["topic"] not in already]
    for topic in newly:
        if train is not None:
            train(topic, state.read_outputs(spark, path, TOPIC_BUFFER_SCHEMA).where(F.col("topic") == topic))
    state.write_batch(spark.createDataFrame([(t,) for t in newly], "topic string"), done_path, batch_id)

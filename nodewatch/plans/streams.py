"""Drift jobs over the selector topics: change points per topic and feature,
and retraining per topic generation.

Records are read with their attached feature set; each (topic, feature)
series runs through an ADWIN detector in arrival order, the only sequential
step.  Any alarm on a record starts a new generation of that topic's buffer, and
every full buffer is trained.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodewatch.functions.adwin import Adwin
from nodewatch.operators import messages as M
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.plans import messages as MP
from nodewatch.plans.models import buffer_layouts, fitted_on_buffer, in_layout
from nodewatch.session import shared_work_dir, written
from nodewatch.sources.tables import read_table
from nodewatch.streaming.drift import series_of

DELTA = 0.002
_DRIFT_SCHEMA = "topic string, feature string, offset_id bigint, position bigint, width bigint, mean double"
_ALARMS = pa.schema([("topic", pa.string()), ("feature", pa.string()), ("offset_id", pa.int64()), ("position", pa.int64()),
                     ("width", pa.int64()), ("mean", pa.float64())])


def change_points(series: DataFrame, delta: float = DELTA) -> DataFrame:
    """The records at which the window of their series (topic, feature, offset_id, value) shrank.

    Columns: topic, feature, offset_id, position in the series, and width and
    mean of the window that is left.  Rows are read in order, a batch at a time,
    so a task holds one detector however long a series is.
    """
    names = ["topic", "feature", "offset_id", "position", "width", "mean"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, detector = None, Adwin(delta=delta)
        for batch in batches:
            found = []
            for topic, feature, offset, value in zip(*(batch.column(c).to_pylist() for c in ("topic", "feature", "offset_id", "value"))):
                if (topic, feature) != key:
                    key, detector = (topic, feature), Adwin(delta=delta)
                if detector.update(value):
                    found.append((topic, feature, offset, detector.ticks, detector.width, detector.total / max(detector.width, 1)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], _ALARMS)

    keys = ["topic", "feature"]
    return series.repartition(*keys).sortWithinPartitions(*keys, "offset_id").mapInArrow(run, _DRIFT_SCHEMA)


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change points per selector topic and feature: the record at which ADWIN shrank its window."""
    return change_points(series_of(read_table(spark, data_dir, "sensor_messages"), read_table(spark, data_dir, "feature_sets")))


def generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marked object records per topic with their generation: 1 + alarms strictly before them,
    counting the alarming record itself as the start of the next generation."""
    att = MP.attach_latest(read_table(spark, data_dir, "sensor_messages"), read_table(spark, data_dir, "feature_sets"))
    entering = M.object_records(att.where(F.col("marked")))
    alarms = detect_drift(spark, data_dir).select("topic", "offset_id").distinct().withColumn("_alarm", F.lit(1))
    flagged = entering.join(alarms, ["topic", "offset_id"], "left").withColumn(
        "_alarm", F.coalesce("_alarm", F.lit(0))
    )
    numbered = with_ordinal(flagged, ["offset_id"], ["topic"], name="_seq")
    running = Window.partitionBy("topic").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    return numbered.withColumn("generation", (F.sum("_alarm").over(running) + 1).cast("int"))


def drift_retrain_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and generation, buffer N records and fit the five families when the buffer fills."""
    msgs = read_table(spark, data_dir, "sensor_messages")
    n = MP.buffer_size_for(msgs)
    gens = generations(spark, data_dir)
    vectors = gens.select("topic", "generation", "offset_id", "config_id", "msg_value", M.label_of(F.col("_doc")).alias("label"))
    buffered = written(with_ordinal(vectors, ["offset_id"], ["topic", "generation"], name="ordinal").where(F.col("ordinal") <= n), "buffers")
    full = buffered.groupBy("topic", "generation").count().where(F.col("count") >= n).orderBy("topic", "generation").collect()
    layouts = buffer_layouts(buffered, read_table(spark, data_dir, "feature_sets"), ["topic", "generation"])
    out_dir = shared_work_dir(spark, "drift_retrain")
    rows = []
    for topic, gen, _ in full:  # one at a time, so that the driver holds the models of one buffer only
        if (topic, gen) in layouts:
            data = in_layout(buffered.where((F.col("topic") == topic) & (F.col("generation") == gen)), layouts[topic, gen])
            found = fitted_on_buffer(data, layouts[topic, gen], os.path.join(out_dir, topic, f"generation={gen}"))
            rows += [{"topic": topic, "generation": gen, **row} for row in found]
    return spark.createDataFrame(
        [(r["topic"], r["generation"], r["model"], r["accuracy"], r["precision"], r["recall"], r["f1"],
          r["training_time"]) for r in rows],
        "topic string, generation int, model string, accuracy double, precision double, recall double, "
        "f1 double, training_time double",
    )

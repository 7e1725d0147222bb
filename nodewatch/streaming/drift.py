"""Streaming change detection per selector topic and feature.

Each micro-batch's (topic, feature, offset, value) rows are cogrouped with
the saved detector state of their key; the grouped function restores the
ADWIN detector, feeds the new values in offset order, emits change points and
the updated state.  A call therefore holds one micro-batch of one key plus a
state of logarithmic size, never the whole history.  State and alarms are
written per batch id, so restarts and replays give the same change points as
one pass over the table.
"""

from __future__ import annotations

import os
import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.functions.adwin import Adwin
from nodewatch.operators import messages as M
from nodewatch.plans import messages as MP
from nodewatch.streaming import state

STATE_SCHEMA = "topic string, feature string, blob binary"
ALARM_SCHEMA = "topic string, feature string, offset_id bigint, position bigint, width bigint, mean double"
_OUT = "kind string, topic string, feature string, offset_id bigint, position bigint, width bigint, mean double, blob binary"
DELTA = 0.002


def series_of(records: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """(topic, feature, offset_id, value) of marked selector records under their attached feature set."""
    att = MP.attach_latest(records, feature_sets)
    objs = M.object_records(att.where(F.col("marked")))
    fields = M.as_map(F.col("msg_value"))
    vec = objs.select("topic", "offset_id", "features",
                      M.feature_vector_dynamic(fields, F.col("features")).alias("_v"))
    exploded = vec.select("topic", "offset_id", F.explode(F.arrays_zip("features", "_v")).alias("_z"))
    return exploded.select(
        "topic", F.col("_z.features").alias("feature"), "offset_id", F.col("_z._v").alias("value")
    ).where(F.col("value").isNotNull())


def _step(series: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
    if len(saved):
        det, seen = pickle.loads(saved["blob"].iat[0])
        topic, feature = saved["topic"].iat[0], saved["feature"].iat[0]
    else:
        det, seen = Adwin(delta=DELTA), 0
        topic, feature = series["topic"].iat[0], series["feature"].iat[0]
    rows = []
    if len(series):
        series = series.sort_values("offset_id", kind="stable")
        for off, val in zip(series["offset_id"].to_numpy(), series["value"].to_numpy()):
            seen += 1
            if det.update(float(val)):
                rows.append(("alarm", topic, feature, int(off), seen, det.width,
                             det.total / det.width if det.width else None, None))
    rows.append(("state", topic, feature, None, None, None, None, pickle.dumps((det, seen))))
    return pd.DataFrame(rows, columns=["kind", "topic", "feature", "offset_id", "position", "width", "mean", "blob"])


def process_drift_batch(batch: DataFrame, batch_id: int, root: str, feature_sets: DataFrame) -> None:
    """foreachBatch body: advance every key's detector over this batch and record change points."""
    spark = batch.sparkSession
    series = series_of(batch, feature_sets)
    saved = state.read_before(spark, os.path.join(root, "state"), batch_id, STATE_SCHEMA)
    out = series.groupBy("topic", "feature").cogroup(saved.groupBy("topic", "feature")).applyInPandas(_step, _OUT)
    out = out.cache()
    state.write_batch(out.where("kind = 'alarm'").select("topic", "feature", "offset_id", "position", "width", "mean"),
                      os.path.join(root, "alarms"), batch_id)
    state.write_batch(out.where("kind = 'state'").select("topic", "feature", "blob"),
                      os.path.join(root, "state"), batch_id)
    out.unpersist()


def alarms(spark: SparkSession, root: str) -> DataFrame:
    return state.read_outputs(spark, os.path.join(root, "alarms"), ALARM_SCHEMA)

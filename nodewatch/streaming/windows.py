"""Count-window quality metrics over a stream of scored records.

Each micro-batch appends its usable rows to the carried, unfinished window
of every key, emits the metrics of each window that became full and carries
the remainder (fewer than N rows per key).  Window numbers continue from the
per-key count of windows already emitted.  The carry and emitted windows are
written per batch id, so a restart or a replayed batch gives the same rows as
one uninterrupted pass.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.operators.metrics import weighted_metrics_from_counts
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.streaming import state

LABEL = "Is_Malicious"


def _schemas(keys: Sequence[str]) -> tuple[str, str, str]:
    kdef = "".join(f"{k} string, " for k in keys)
    carry = f"{kdef}pred_id bigint, {LABEL} int, prediction int"
    done = f"{kdef}done bigint"
    out = (f"{kdef}window bigint, first_pred_id bigint, last_pred_id bigint, rows bigint, accuracy double, "
           "precision double, recall double, f1_score double")
    return carry, done, out


def process_batch(batch: DataFrame, batch_id: int, root: str, size: int, keys: Sequence[str] = ()) -> None:
    """foreachBatch body: emit full windows of this batch, carry the rest."""
    spark = batch.sparkSession
    keys = list(keys)
    carry_schema, done_schema, _ = _schemas(keys)
    carry_path, done_path = os.path.join(root, "carry"), os.path.join(root, "done")
    out_path = os.path.join(root, "windows")
    usable = batch.where(F.col(LABEL).isNotNull() & F.col("prediction").isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    new_rows = usable.select(*keys, "pred_id", LABEL, "prediction")
    carried = state.read_before(spark, carry_path, batch_id, carry_schema)
    done = state.read_before(spark, done_path, batch_id, done_schema)
    rows = carried.unionByName(new_rows)
    numbered = with_ordinal(rows, ["pred_id"], keys, name="_pos")
    if keys:
        numbered = numbered.join(done, keys, "left").withColumn("_done", F.coalesce("done", F.lit(0))).drop("done")
    else:
        prior = done.first()
        numbered = numbered.withColumn("_done", F.lit(prior["done"] if prior else 0).cast("bigint"))
    numbered = numbered.withColumn("_w", F.floor((F.col("_pos") - 1) / F.lit(size)).cast("bigint"))
    totals = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    tagged = (numbered.join(totals, keys) if keys else numbered.withColumn("_total", F.lit(rows.count())))
    full_windows = F.floor(F.col("_total") / F.lit(size))
    tagged = tagged.withColumn("_full", F.col("_w") < full_windows).withColumn(
        "window", F.col("_done") + F.col("_w") + 1)
    full = tagged.where("_full")
    counts = full.groupBy(*keys, "window", F.col(LABEL).alias("_y"), F.col("prediction").alias("_p")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("pred_id").alias("_first"), F.max("pred_id").alias("_last"))
    bounds = counts.groupBy(*keys, "window").agg(F.min("_first").alias("first_pred_id"),
                                                 F.max("_last").alias("last_pred_id"))
    metrics = weighted_metrics_from_counts(counts, [*keys, "window"]).join(bounds, [*keys, "window"])
    emitted = metrics.select(*keys, "window", "first_pred_id", "last_pred_id", "rows", "accuracy",
                             "precision", "recall", "f1_score")
    rest = tagged.where(~F.col("_full")).select(*keys, "pred_id", LABEL, "prediction")
    new_done = tagged.groupBy(*keys).agg(
        (F.max("_done") + F.max(full_windows)).cast("bigint").alias("done"))
    if not keys:  # a batch without usable rows, and nothing carried, leaves the count as it was
        new_done = new_done.select(F.coalesce("done", F.lit(prior["done"] if prior else 0).cast("bigint")).alias("done"))
    if keys:
        new_done = done.join(new_done.select(*keys), keys, "left_anti").unionByName(new_done)
    state.write_batch(emitted, out_path, batch_id)
    state.write_batch(rest, carry_path, batch_id)
    state.write_batch(new_done, done_path, batch_id)


def emitted_windows(spark: SparkSession, root: str, keys: Sequence[str] = ()) -> DataFrame:
    _, _, out_schema = _schemas(list(keys))
    return state.read_outputs(spark, os.path.join(root, "windows"), out_schema)


def start(stream: DataFrame, root: str, size: int, keys: Sequence[str] = (), trigger: dict | None = None):
    """Start the metrics query on a streaming DataFrame of scored records."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root, size, keys)).option(
        "checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()

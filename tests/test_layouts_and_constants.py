"""Constant columns in correlations, batches without usable rows, and one feature layout per buffer."""

from __future__ import annotations

from pyspark.sql import Row
from nodewatch.plans import models
from nodewatch.streaming import windows


def test_a_batch_without_usable_rows_keeps_the_window_count(spark, scratch):
    schema = "pred_id long, Is_Malicious int, prediction int"
    batches = [[(i, 1, 1) for i in range(4)], [(4, None, 1)], [(i, 0, 0) for i in range(5, 9)]]
    for batch_id, rows in enumerate(batches):
        windows.process_batch(spark.createDataFrame(rows, schema), batch_id, scratch, 2)
    assert sorted(r["window"] for r in windows.emitted_windows(spark, scratch).collect()) == [1, 2, 3, 4]


def test_a_buffer_with_two_feature_sets_keeps_every_complete_row(spark):
    sets = spark.createDataFrame([
        Row(config_id=1, published_at=1, features=["SNR"]), Row(config_id=2, published_at=2, features=["SNR", "Bandwidth", "other"]),
        Row(config_id=3, published_at=3, features=["other"])])
    full, partial = '{"SNR": 1, "Bandwidth": 2.5}', '{"SNR": 1}'
    buffer = spark.createDataFrame([("t", i, 1 + i % 3, full if i else partial, 1) for i in range(9)],
                                   "topic string, offset_id long, config_id long, msg_value string, label int")
    layouts = models.buffer_layouts(buffer, sets, ["topic"])
    assert layouts == {("t",): ["SNR", "Bandwidth"]}
    rows = models.in_layout(buffer, layouts["t",]).collect()
    assert sorted(r.offset_id for r in rows) == list(range(1, 9)) and rows[0].features.toArray().tolist() == [1.0, 2.5]

"""Scored-record quality reports against reference SQL and worked examples."""

from __future__ import annotations

import os

import pytest

from nodewatch.operators.metrics import binary_metrics, weighted_metrics
from nodewatch.plans import quality
from tests.oracle import assert_same_rows, duck


CASES = [
    ("window_quality_metrics", quality.window_quality_metrics, quality.WINDOW_QUALITY_METRICS_SQL),
    ("client_window_quality_metrics", quality.client_window_quality_metrics,
     quality.CLIENT_WINDOW_QUALITY_METRICS_SQL),
    ("client_prediction_quality", quality.client_prediction_quality, quality.CLIENT_PREDICTION_QUALITY_SQL),
    ("binary_detection_metrics", quality.binary_detection_metrics, quality.BINARY_DETECTION_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def _worked_example(spark):
    # TP 2, FN 1, FP 2, TN 5, plus rows missing a label or a prediction.
    rows = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 5 + [(None, 1), (0, None)]
    return spark.createDataFrame(rows, "y int, p int")


def test_weighted_metrics_worked_example(spark):
    r = weighted_metrics(_worked_example(spark), [], "y", "p").first()
    assert r["rows"] == 10
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["precision"] == pytest.approx(0.733333, abs=1e-6)
    assert r["recall"] == pytest.approx(0.7)
    assert r["f1_score"] == pytest.approx(0.709890, abs=1e-6)


def test_binary_metrics_worked_example(spark):
    r = binary_metrics(_worked_example(spark), "y", "p").first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 2, 1, 5)
    assert r["precision"] == pytest.approx(0.5)
    assert r["recall"] == pytest.approx(0.666667, abs=1e-6)
    assert r["f1"] == pytest.approx(0.571429, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.690476, abs=1e-6)


def test_binary_metrics_single_class_has_null_auc(spark):
    df = spark.createDataFrame([(1, 1), (1, 0)], "y int, p int")
    assert binary_metrics(df, "y", "p").first()["roc_auc"] is None


def test_window_of_partial_rows_emits_nothing(spark):
    from nodewatch.operators.windows import count_window_metrics
    rows = [(i, i % 2, (i // 3) % 2) for i in range(1, 2501)]
    df = spark.createDataFrame(rows, "id long, y int, p int")
    out = count_window_metrics(df, "id", 1000, "y", "p").orderBy("window").collect()
    assert [r["window"] for r in out] == [1, 2]
    assert (out[1]["first_id"], out[1]["last_id"]) == (1001, 2000)

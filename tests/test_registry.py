"""Fold-score bookkeeping against reference SQL and the tie-break example."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from nodewatch.plans import registry as G
from tests.oracle import assert_same_rows, duck

CASES = [
    ("average_fold_scores", G.average_fold_scores, G.AVERAGE_FOLD_SCORES_SQL),
    ("cumulative_fold_reports", G.cumulative_fold_reports, G.CUMULATIVE_FOLD_REPORTS_SQL),
    ("best_model_per_run", G.best_model_per_run, G.BEST_MODEL_PER_RUN_SQL),
    ("promote_best_model", G.promote_best_model, G.PROMOTE_BEST_MODEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_equal_metrics_pick_faster_model(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, 7, "global", "slow", 1, 0.9, 0.9, 0.9, 0.9, 2.0, t),
        (2, 7, "global", "fast", 1, 0.9, 0.9, 0.9, 0.9, 1.0, t),
    ]
    schema = ("score_id long, run_id long, scope string, model string, fold int, accuracy double, "
              "precision double, recall double, f1 double, training_seconds double, finished_at timestamp")
    lb = G.average_fold_scores_of(spark.createDataFrame(rows, schema))
    assert G.best_of(lb, ["run_id"]).first()["model"] == "fast"


def test_duplicate_log_keeps_latest(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, 7, "global", "m", 1, 0.5, 0.5, 0.5, 0.5, 1.0, t),
        (2, 7, "global", "m", 1, 0.7, 0.7, 0.7, 0.7, 1.1, t + dt.timedelta(seconds=3)),
    ]
    schema = ("score_id long, run_id long, scope string, model string, fold int, accuracy double, "
              "precision double, recall double, f1 double, training_seconds double, finished_at timestamp")
    r = G.average_fold_scores_of(spark.createDataFrame(rows, schema)).first()
    assert (r["folds"], r["avg_accuracy"], r["training_time"]) == (1, 0.7, 1.1)

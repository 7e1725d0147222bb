"""Scores of measure subsets against metrics of a model that may split on the subset only."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodewatch.models import boosting, trees
from nodewatch.operators.metrics import regression_metrics
from nodewatch.plans.selection import subset_scorer
from nodewatch.schema import LABEL, MEASURES


@pytest.fixture(scope="module")
def frames(spark):
    x = np.random.default_rng(2).normal(size=(900, len(MEASURES)))
    y = (x[:, 1] + x[:, 4] > 0.3).astype(int)
    rows = [(i, int(v), *map(float, r)) for i, (v, r) in enumerate(zip(y, x))]
    data = spark.createDataFrame(rows, f"reading_id long, {LABEL} int, " + ", ".join(f"{m} double" for m in MEASURES))
    return data.where("reading_id < 700"), data.where("reading_id >= 700")


def test_scores_are_those_of_a_model_on_the_subset(spark, frames):
    train, test = frames
    subset = [MEASURES[1], MEASURES[4], MEASURES[9]]
    alone, empty, poor = subset_scorer(train, test)([subset, [], [MEASURES[9]]])
    assert empty == {"mse": None, "accuracy": None, "r2": None}
    assert alone["mse"] < poor["mse"] and alone["accuracy"] > 0.9
    params = boosting.BoostParams(**trees.BOOSTING["boosted_regressor"], measures=(1, 4, 9))
    model = boosting.fit_many(train.withColumn("w", F.lit(1.0)), MEASURES, LABEL, [(params, "w")], "reading_id")[0]
    assert {i for i, n in enumerate(model.split_counts) if n} == {1, 4, 9}
    expected = regression_metrics(model.transform(test, [LABEL], "score"), LABEL, "score").first()
    assert all(alone[k] == pytest.approx(expected[k]) for k in alone)

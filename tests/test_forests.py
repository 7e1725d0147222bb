"""Forests: subtrees in files score as in memory, saved forests score alike, and bootstrapped trees learn a rule."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import DataFrame

from nodewatch.models import forests

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, size=(400, 3))
    return spark.createDataFrame([(i, *map(float, r), int(r[1] > 6 or r[2] < 2)) for i, r in enumerate(x)],
                                 "id long, a double, b double, c double, y int").cache()


def _scores(forest, df):
    return {r["id"]: r["probability"] for r in forest.transform(df, ["id"]).collect()}


@pytest.mark.parametrize("kind", [{"drawn": True}, {"bootstrap": True}], ids=["drawn", "bootstrap"])
def test_large_forests_stay_off_the_driver(spark, planted, scratch, kind):
    small = forests.fit(planted, FEATURES, "y", trees=5, local_rows=250, **kind)
    large = forests.fit(planted, FEATURES, "y", trees=5, local_rows=250, in_memory=0, **kind)
    assert isinstance(large.subtrees, DataFrame)
    assert sum(len(upper.feature) for upper in large.uppers) < sum(len(tree.feature) for tree in small.trees) / 2
    expected = _scores(small, planted)
    assert _scores(large, planted) == pytest.approx(expected)
    assert large.featureImportances == pytest.approx(small.featureImportances)
    large.save(os.path.join(scratch, "forest"))
    loaded = forests.Forest.load(os.path.join(scratch, "forest"), FEATURES, large.featureImportances)
    assert _scores(loaded, planted) == pytest.approx(expected)
    right = [(expected[r["id"]] > 0.5) == r["y"] for r in planted.collect()]
    assert np.mean(right) > 0.97


def test_one_class_and_no_rows_make_leaves(planted):
    for rows, share in ((planted.where("y = 1"), 1.0), (planted.where("id < 0"), 0.0)):
        forest = forests.fit(rows, FEATURES, "y", trees=2, bootstrap=True)
        assert set(_scores(forest, planted).values()) == {share}

"""Extremely randomised forest: planted rule, partition independence, both growth paths."""

from __future__ import annotations

import numpy as np
import pytest

from nodewatch.models import extratrees as X


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, size=(600, 4))
    y = ((x[:, 1] > 6) | (x[:, 3] < 2)).astype(int)
    rows = [(i, *map(float, r), int(v)) for i, (r, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y int")


def _fit(df, local_rows):
    return X.fit(df, ["a", "b", "c", "d"], "y", trees=20, seed=7, local_rows=local_rows, max_features=2)


@pytest.mark.parametrize("local_rows", [10_000, 40], ids=["local", "distributed"])
def test_planted_rule_is_learnt(spark, planted, local_rows):
    model = _fit(planted, local_rows)
    out = model.transform(planted, ["id", "y"]).collect()
    acc = np.mean([r["prediction"] == r["y"] for r in out])
    assert acc == 1.0  # fully grown trees fit their training rows
    imp = model.featureImportances
    assert imp.sum() == pytest.approx(1.0)
    assert imp[1] + imp[3] > 0.6


def test_forest_ignores_partitioning(spark, planted):
    a = _fit(planted.repartition(5), 40)
    b = _fit(planted.coalesce(1), 40)
    for ta, tb in zip(a.trees, b.trees):
        assert ta.feature == tb.feature
        assert np.allclose(ta.threshold, tb.threshold)


def test_forest_ignores_where_growth_turns_local(spark, planted):
    x = np.random.default_rng(1).uniform(0, 10, size=(500, 4))
    first, second, third = (_fit(planted, n).probability(x) for n in (10_000, 150, 40))
    assert (first == second).all() and (second == third).all()

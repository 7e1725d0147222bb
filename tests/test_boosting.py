"""Histogram boosting: first split against brute force, weights as copies, partition independence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodewatch.models import boosting as B


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3))
    y = ((x[:, 0] + 0.5 * x[:, 2] + rng.normal(0, 0.3, 400)) > 0).astype(int)
    data = [(i, *map(float, r), int(v)) for i, (r, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id long, a double, b double, c double, y int").withColumn("w", F.lit(1.0))


def _trees(model):
    return [(t.feature, t.bin, [round(v, 9) for v in t.value]) for t in model.state.trees]


def test_stump_matches_brute_force(spark, rows):
    params = B.BoostParams(rounds=1, learning_rate=1.0, max_depth=1, l2=1.0)
    model = B.fit_many(rows, ["a", "b", "c"], "y", [(params, "w")], "id")[0]
    x = np.array([[r["a"], r["b"], r["c"]] for r in rows.orderBy("id").collect()])
    y = np.array([r["y"] for r in rows.orderBy("id").collect()], float)
    p0 = y.mean()
    g, h = p0 - y, np.full(len(y), p0 * (1 - p0))
    best = None
    for j in range(3):
        bins = np.searchsorted(np.asarray(model.cuts[j]), x[:, j], side="right")
        for b in range(bins.max()):
            left = bins <= b
            gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[~left].sum(), h[~left].sum()
            gain = gl ** 2 / (hl + 1) + gr ** 2 / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
            if best is None or gain > best[0] + 1e-12:
                best = (gain, j, b, -gl / (hl + 1), -gr / (hr + 1))
    tree = model.state.trees[0]
    assert (tree.feature[0], tree.bin[0]) == (best[1], best[2])
    assert tree.value[tree.left[0]] == pytest.approx(best[3])
    assert tree.value[tree.right[0]] == pytest.approx(best[4])


@pytest.mark.parametrize("leaves", [None, 6], ids=["depth-wise", "best-first"])
def test_weights_equal_copies(spark, rows, leaves):
    params = B.BoostParams(rounds=3, learning_rate=0.3, max_depth=None if leaves else 3, max_leaves=leaves,
                           min_child_rows=2)
    doubled = rows.where("id < 100").withColumn("w", F.lit(2.0)).unionByName(rows.where("id >= 100"))
    copies = rows.where("id < 100").unionByName(rows.where("id < 100").withColumn("id", F.col("id") + 10_000)) \
        .unionByName(rows.where("id >= 100"))
    cuts = B.fit_many(rows, ["a", "b", "c"], "y", [(B.BoostParams(rounds=0), "w")], "id")[0].cuts
    cuts = [list(c) for c in cuts]
    a = B.fit_many(doubled, ["a", "b", "c"], "y", [(params, "w")], "id", cuts=cuts)[0]
    b = B.fit_many(copies, ["a", "b", "c"], "y", [(params, "w")], "id", cuts=cuts)[0]
    assert a.state.base == pytest.approx(b.state.base)
    ta, tb = a.state.trees, b.state.trees
    assert [t.feature for t in ta] == [t.feature for t in tb]
    assert all(np.allclose(x.value, z.value) for x, z in zip(ta, tb))


def test_best_first_respects_leaf_budget(spark, rows):
    params = B.BoostParams(rounds=2, learning_rate=0.3, max_depth=None, max_leaves=5, min_child_rows=2)
    model = B.fit_many(rows, ["a", "b", "c"], "y", [(params, "w")], "id")[0]
    for t in model.state.trees:
        reach, stack = 0, [0]
        while stack:
            n = stack.pop()
            if t.feature[n] < 0:
                reach += 1
            else:
                stack += [t.left[n], t.right[n]]
        assert reach == 5


def test_fit_ignores_partitioning(spark, rows):
    params = B.BoostParams(rounds=3, learning_rate=0.3, max_depth=2, subsample=0.7, colsample=0.67)
    a = B.fit_many(rows.repartition(4), ["a", "b", "c"], "y", [(params, "w")], "id")[0]
    b = B.fit_many(rows.coalesce(1), ["a", "b", "c"], "y", [(params, "w")], "id")[0]
    assert _trees(a) == _trees(b)


@pytest.mark.parametrize("leaves", [None, 6], ids=["depth-wise", "best-first"])
def test_shared_passes_grow_equal_models(spark, rows, leaves, monkeypatch):
    specs = [(B.BoostParams(rounds=12, learning_rate=0.3, max_depth=None if leaves else 3, max_leaves=leaves, min_child_rows=20,
                            subsample=0.8, colsample=0.67, seed=seed), "w") for seed in (1, 2)]
    cuts = [list(np.linspace(-2, 2, 15))] * 3
    apart = B.fit_many(rows, ["a", "b", "c"], "y", specs, "id", cuts=cuts)
    monkeypatch.setattr(B, "ROWS_PER_TASK", 100)
    shared = B.fit_many(rows, ["a", "b", "c"], "y", specs, "id", cuts=cuts)
    x = np.random.default_rng(5).normal(size=(500, 3))
    assert all(np.allclose(a.margin(x), b.margin(x)) for a, b in zip(apart, shared))
    assert all(m.state.seconds > 0 for m in apart + shared)


def test_shared_passes_count_only_the_smaller_children(spark, rows, monkeypatch):
    monkeypatch.setattr(B, "ROWS_PER_TASK", 100)
    total, counted = B._SharedBlocks.total, []

    def observed(*args):
        found = total(*args)
        counted.append({m: histograms.shape for m, (histograms, _) in found.items()})
        return found

    monkeypatch.setattr(B._SharedBlocks, "total", observed)
    params = B.BoostParams(rounds=2, learning_rate=0.3, max_depth=3)
    model = B.fit_many(rows, ["a", "b", "c"], "y", [(params, "w")], "id", cuts=[list(np.linspace(-2, 2, 15))] * 3)[0]
    assert all(len(t.feature) > 7 for t in model.state.trees)
    assert counted == [{0: (3, nodes, 3, 16)} for nodes in (1, 1, 2)] * 2


def test_best_first_trees_take_a_pass_for_each_level(spark, rows, monkeypatch):
    monkeypatch.setattr(B, "ROWS_PER_TASK", 100)
    total, passes = B._SharedBlocks.total, []
    monkeypatch.setattr(B._SharedBlocks, "total", lambda *args: passes.append(1) or total(*args))
    params = B.BoostParams(rounds=1, max_depth=None, max_leaves=12, min_child_rows=2)
    tree = B.fit_many(rows, ["a", "b", "c"], "y", [(params, "w")], "id")[0].state.trees[0]

    def levels(node):
        return 0 if tree.feature[node] < 0 else 1 + max(levels(tree.left[node]), levels(tree.right[node]))

    assert sum(f >= 0 for f in tree.feature) == 11
    assert len(passes) <= levels(0) + 2


def test_small_and_large_nodes_are_counted_alike():
    rng = np.random.default_rng(3)
    columns, values = rng.integers(0, 16, (5, 3000)), rng.random((3, 3000))
    rows = np.flatnonzero(rng.random(3000) < 0.5)
    codes = B._paired(columns, 16)
    for part in (rows, rows[:100]):  # more and fewer rows than pairs of bins
        expected = [[np.bincount(c[part], v[part], 16) for c in columns] for v in values]
        found = B._histogram(codes, 16, part, lambda r: [v[r] for v in values], np.ones(5, bool))
        assert np.allclose(found, expected)


def test_cuts_are_close_to_quantiles_of_all_tasks(spark):
    data = spark.range(0, 100_000, 1, 7).selectExpr("cast(id as double) a", "cast(id % 3 as double) b")
    a, b = B._quantiles(data, 4)
    assert np.allclose(a, [24_999, 49_999, 74_999], atol=100)
    assert b == [0.0, 1.0, 2.0]

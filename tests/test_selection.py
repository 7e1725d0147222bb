"""Linear selectors against brute-force numpy fits on the raw rows, searches and drift on known inputs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from nodewatch.functions.adwin import Adwin
from nodewatch.plans import readings as R
from nodewatch.plans import selection as S
from nodewatch.schema import LABEL, MEASURES


@pytest.fixture(scope="module")
def raw(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = R.complete_readings(spark, d).orderBy("reading_id").select(*MEASURES, LABEL).collect()
    arr = np.array([[float(v) for v in r] for r in rows])
    return d, arr[:, :-1], arr[:, -1]


def _r2_cv(x, y, cols, k=5):
    n = len(y)
    q, r = divmod(n, k)
    sizes = [q + 1 if i < r else q for i in range(k)]
    bounds = np.cumsum([0] + sizes)
    scores = []
    for f in range(k):
        te = np.zeros(n, bool)
        te[bounds[f]:bounds[f + 1]] = True
        a = np.column_stack([np.ones((~te).sum()), x[~te][:, cols]])
        coef = np.linalg.lstsq(a, y[~te], rcond=None)[0]
        pred = np.column_stack([np.ones(te.sum()), x[te][:, cols]]) @ coef
        sse = ((y[te] - pred) ** 2).sum()
        sst = ((y[te] - y[te].mean()) ** 2).sum()
        scores.append(1 - sse / sst)
    return float(np.mean(scores))


def test_forward_selection_matches_brute_force(spark, raw):
    d, x, y = raw
    chosen = []
    for _ in range(5):
        best = max((j for j in range(17) if j not in chosen),
                   key=lambda j: (round(_r2_cv(x, y, sorted(chosen + [j])), 9), -j))
        chosen.append(best)
    got = S.select_forward(spark, d).where("selected").orderBy("added_at").collect()
    assert [MEASURES.index(r["feature"]) for r in got] == chosen
    assert got[-1]["score_after"] == pytest.approx(_r2_cv(x, y, sorted(chosen)), abs=1e-6)


def test_rfe_matches_brute_force(spark, raw):
    d, x, y = raw
    kept = list(range(17))
    order = []
    while len(kept) > 5:
        a = np.column_stack([np.ones(len(y)), x[:, kept]])
        coef = np.linalg.lstsq(a, y, rcond=None)[0][1:]
        pos = int(np.argmin(np.abs(coef)))
        order.append(kept.pop(pos))
    got = S.select_rfe(spark, d).where("eliminated_at is not null").orderBy("eliminated_at").collect()
    assert [MEASURES.index(r["feature"]) for r in got] == order


def test_elastic_net_is_a_minimiser(spark, raw):
    d, x, y = raw
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    got = S.select_elastic_net(spark, d).orderBy("position").collect()
    w = np.array([r["score"] for r in got])
    # Signs come from the correlation with the label at the optimum; recover them by refitting the objective.
    signs = np.sign(z.T @ (y - y.mean()))
    w = w * signs
    alpha, rho = 0.1, 0.5

    def obj(v):
        b = y.mean() - (z @ v).mean()
        return ((y - b - z @ v) ** 2).sum() / (2 * len(y)) + alpha * rho * np.abs(v).sum() + alpha * (1 - rho) / 2 * (v ** 2).sum()

    base = obj(w)
    rng = np.random.default_rng(0)
    for _ in range(50):
        assert obj(w + rng.normal(0, 1e-3, 17)) >= base - 1e-12


def test_adwin_fires_after_a_step_not_on_flat_data():
    rng = np.random.default_rng(3)
    flat = Adwin()
    assert not any(flat.update(v) for v in rng.normal(0.5, 0.05, 3000))
    step = Adwin()
    alarms = [i for i, v in enumerate(np.concatenate([rng.normal(0.2, 0.05, 1500), rng.normal(0.8, 0.05, 1500)]))
              if step.update(v)]
    assert alarms and 1500 <= alarms[0] < 1700
    assert math.isfinite(step.total)

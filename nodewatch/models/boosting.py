"""Histogram gradient boosting on Spark, first or second order, depth-wise or best-first.

Measures are cut into quantile bins once and every partition of training
rows becomes one block of bin indices.  A pass over the blocks builds, for
every model being fitted and every node being evaluated, histograms of gradient
sums, Hessian sums and row weights per (measure, bin), from which splits are
picked.  A model's training rows are given by a per-row weight, so exclusion of
a fold, rebalancing copies and bagging are weights, not copies of the data.

Only the smaller child of a split is counted; the larger one's histogram is
the parent's without it.  A block holds the bins of two measures in each number,
so that one count serves both.  Where the rows make one block
(``ROWS_PER_TASK``), a Spark job for every pass would take longer than the
counting: each model is fitted in a task of its own, all side by side.  Beyond that, every
pass is one Spark job over the cached blocks that all models share; executors add
up the histograms, so that one for each counted node reaches the driver, however
many rows and blocks there are.  Both ways grow the same trees, but for the
rounding of sums.

Growth:

* depth-wise: all nodes of a level are evaluated in one pass;
* best-first: a pass evaluates the children of all leaves that can still be
  among the chosen ones, whatever gains their children turn out to have.  A tree
  takes as many passes as it has levels, and its splits are exactly the best-first ones.

Each block also carries every model's margins; after a round the blocks are
advanced by the new trees and, on the cluster, their lineage is cut by a
reliable checkpoint every few rounds, so a lost executor recomputes a short
chain.
"""

from __future__ import annotations

import heapq
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class BoostParams:
    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3
    max_leaves: int | None = None
    l2: float = 0.0
    min_child_rows: float = 1.0
    min_child_hessian: float = 0.0
    second_order_gain: bool = True
    loss: str = "logistic"
    colsample: float = 1.0
    subsample: float = 1.0
    bag_every: int = 1
    seed: int = 42
    measures: tuple[int, ...] | None = None  # places of the measures that may split; all if None


@dataclass
class BTree:
    feature: list = field(default_factory=list)
    bin: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)
    gain: list = field(default_factory=list)

    def add(self) -> int:
        for a, v in ((self.feature, -1), (self.bin, 0), (self.left, -1), (self.right, -1),
                     (self.value, 0.0), (self.gain, 0.0)):
            a.append(v)
        return len(self.feature) - 1

    def arrays(self):
        return (np.asarray(self.feature, np.int64), np.asarray(self.bin, np.int64),
                np.asarray(self.left, np.int64), np.asarray(self.right, np.int64),
                np.asarray(self.value, float))


def route(arrays, xb: np.ndarray) -> np.ndarray:
    feat, thr, left, right, _ = arrays
    idx = np.zeros(xb.shape[0], dtype=np.int64)
    active = feat[idx] >= 0
    while active.any():
        r = np.nonzero(active)[0]
        n = idx[r]
        go = xb[r, feat[n]] <= thr[n]
        idx[r] = np.where(go, left[n], right[n])
        active[r] = feat[idx[r]] >= 0
    return idx


def _sums(loss: str, y: np.ndarray, margin: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """What histograms add up for each row: gradient, Hessian and weight, or only two where the last are equal."""
    if loss == "logistic":
        p = 1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35)))
        return [(p - y) * weight, np.maximum(p * (1 - p), 1e-16) * weight, weight.astype(float)]
    return [(margin - y) * weight, weight.astype(float)]


def _paired(columns: np.ndarray, nbins: int) -> np.ndarray:
    """The bins of two measures in each number; ``columns`` has a line of bins per measure."""
    codes = columns[::2].astype(np.min_scalar_type(nbins * nbins - 1)) * nbins
    codes[: len(columns) // 2] += columns[1::2].astype(codes.dtype)
    return codes


def _goes_left(codes: np.ndarray, nbins: int, measure: int, cut: int, rows: np.ndarray) -> np.ndarray:
    """Which of ``rows`` have a bin of ``measure`` up to ``cut``."""
    found = codes[measure // 2].take(rows)
    return found % nbins <= int(cut) if measure % 2 else found < (int(cut) + 1) * nbins


def _histogram(codes: np.ndarray, nbins: int, rows: np.ndarray, sums: Callable[[np.ndarray], list[np.ndarray]],
               allowed: np.ndarray) -> np.ndarray:
    """Gradients, Hessians and weights of ``rows`` per measure and bin; measures that may not split can stay 0."""
    pairs = np.unique(np.flatnonzero(allowed) // 2)
    out = np.zeros((3, len(codes), 2, nbins))
    if len(rows) < nbins * nbins:
        keys = np.stack(np.divmod(codes[pairs[:, None], rows].astype(np.intp), nbins), axis=1)
        keys += np.arange(2 * len(pairs)).reshape(-1, 2, 1) * nbins
        found = [np.bincount(keys.ravel(), np.tile(v, 2 * len(pairs)), 2 * len(pairs) * nbins) for v in sums(rows)]
        counted = np.reshape(found, (len(found), len(pairs), 2, nbins))
    else:
        both = np.zeros((3, len(pairs), nbins * nbins))
        for start in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[start:start + ROWS_AT_ONCE]
            values = sums(part)
            for i, pair in enumerate(pairs):
                cells = codes[pair].take(part).astype(np.intp)
                for total, value in zip(both[:, i], values):
                    total += np.bincount(cells, value, nbins * nbins)
        both = both[: len(values)].reshape(len(values), len(pairs), nbins, nbins)
        counted = np.stack([both.sum(axis=3), both.sum(axis=2)], axis=2)
    out[:, pairs] = counted if len(counted) == 3 else counted[[0, 1, 1]]
    return out.reshape(3, -1, nbins)[:, : len(allowed)]


@dataclass
class ModelState:
    params: BoostParams
    base: float
    number: int = 0  # place among the models fitted together; seeds the draws of measures
    seconds: float = 0.0
    trees: list = field(default_factory=list)
    features: list = field(default_factory=list)  # allowed measure indices per tree
    current: BTree | None = None


ROWS_PER_TASK = 1_000_000
ROWS_PER_BLOCK = 1_000_000  # in shared passes, where every block sends its histograms over the network
CHECKPOINT_EVERY = 10  # rounds between lineage cuts of the margin blocks
RANKS = 2_000
ROWS_AT_ONCE = 32_768  # rows whose bins and sums stay in a processor's cache while they are counted


def _mix(z: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: a well-mixed 64-bit hash of each value."""
    z = (z + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def bag_mask(ids: np.ndarray, seed: int, draw: int, share: float) -> np.ndarray:
    """Seeded per-row bagging draw: a pure function of (seed, draw, row id)."""
    with np.errstate(over="ignore"):
        key = np.uint64((seed * 1_000_003 + draw) & 0xFFFFFFFFFFFFFFFF)
        u = _mix(ids.astype(np.uint64) ^ _mix(np.array([key], dtype=np.uint64))[0])
    return (u >> np.uint64(11)).astype(np.float64) / float(1 << 53) < share


def _quantiles(data: DataFrame, shares: int) -> list[list[float]]:
    """Values that cut the rows of every column into so many nearly equal shares.

    Each task sorts its rows and sends ``RANKS`` evenly spaced values of a column,
    so the place of a cut is wrong by 1 / ``RANKS`` of the rows at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]
        for j, column in enumerate(zip(*parts)):
            values = np.sort(np.concatenate(column))
            values = values[: np.searchsorted(values, np.nan)]  # these are last
            ends = np.unique(np.ceil(np.linspace(0, len(values), RANKS + 1)[1:]).astype(np.int64))
            ends = ends[ends > 0]
            yield pa.RecordBatch.from_pydict({"measure": pa.array(np.full(len(ends), j, np.int32)), "value": pa.array(values[ends - 1]),
                                              "rows": pa.array(np.diff(ends, prepend=0))})

    found = data.mapInArrow(run, "measure int, value double, rows long").toArrow()
    measure, value, rows = (found.column(c).to_numpy() for c in ("measure", "value", "rows"))
    cuts = []
    for j in range(len(data.columns)):
        own = np.flatnonzero(measure == j)
        own = own[np.argsort(value[own], kind="stable")]
        reached = np.cumsum(rows[own])
        wanted = [math.ceil(i * reached[-1] / shares) for i in range(1, shares)] if len(own) else []
        cuts.append(np.unique(value[own][np.searchsorted(reached, wanted)]).tolist() if wanted else [])
    return cuts


def _blocks(data: DataFrame, cuts: list, wcols: list) -> RDD:
    """One block of bins (see ``_paired``), labels, weights and ids per partition that has rows."""
    cut_arrays = [np.asarray(c, float) for c in cuts]
    nbins = _bins(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            column = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            bins = np.stack([np.searchsorted(c, column[f"x{j}"], side="right") for j, c in enumerate(cut_arrays)])
            parts.append((_paired(bins, nbins), column["_y"], np.stack([column[c] for c in wcols]), column["_id"]))
        if sum(len(part[1]) for part in parts):
            block = [np.concatenate(arrays, axis=-1).tobytes() for arrays in zip(*parts)]
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in block], ["x", "y", "w", "id"])

    def block(row):
        y = np.frombuffer(row["y"])
        codes = np.frombuffer(row["x"], np.min_scalar_type(nbins * nbins - 1)).reshape(-1, len(y))
        w = np.frombuffer(row["w"]).reshape(-1, len(y))
        return codes, _compact(y), _compact(w), np.frombuffer(row["id"], np.int64)

    return data.mapInArrow(run, "x binary, y binary, w binary, id binary").rdd.map(block)


def _bins(cuts: list) -> int:
    return max(len(c) for c in cuts) + 1


def _rows_at(arrays: tuple, codes: np.ndarray, nbins: int, rows: np.ndarray,
             nodes: list[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each of ``nodes`` (leaves of a tree; all if None) that ``rows`` reach, with its rows."""
    feature, cut, left, right, _ = arrays
    wanted = np.full(len(feature), nodes is None)
    wanted[nodes or []] = True
    for node in np.flatnonzero(feature >= 0)[::-1]:  # children come after their parent
        wanted[node] = wanted[left[node]] or wanted[right[node]]
    waiting = [(0, rows)]
    while waiting:
        node, rows = waiting.pop()
        if feature[node] < 0:
            yield node, rows
            continue
        goes_left = _goes_left(codes, nbins, feature[node], cut[node], rows)
        for child, chosen in ((left[node], goes_left), (right[node], ~goes_left)):
            if wanted[child]:
                part = rows[chosen]
                if len(part):
                    waiting.append((child, part))


def _advance_fn(trees: list, lrs: list, nbins: int):
    """Add each model's newly finished tree to the margins carried by a block."""
    arrays = [(m, t.arrays()) for m, t in trees]

    def run(block):
        codes, y, w, ids, margins = block
        margins = margins.copy()
        for m, arr in arrays:
            for leaf, rows in _rows_at(arr, codes, nbins, np.arange(len(y))):
                margins[m, rows] += lrs[m] * arr[4][leaf]
        return (codes, y, w, ids, margins)

    return run


def _pass_fn(p: int, nbins: int, states: list, evaluate: list, weight_index: list, bagging: list):
    """The work of one pass on a block: per model, histograms of the requested nodes and the seconds they took."""
    # Capture only what a pass needs: the trees being grown, not the finished ones.
    partial = [s.current.arrays() if s.current is not None else None for s in states]
    losses = [s.params.loss for s in states]
    allowed = [s.features[-1] for s in states]

    def histograms(m: int, block: tuple) -> np.ndarray:
        codes, y, weights, ids, margins = block
        w = weights[weight_index[m]]
        if bagging[m] is not None:
            seed, draw, share = bagging[m]
            w = np.where(bag_mask(ids, seed, draw, share), w, 0)

        def sums(rows: np.ndarray) -> list[np.ndarray]:
            return _sums(losses[m], y.take(rows), margins[m].take(rows), w.take(rows))

        found = np.zeros((3, len(evaluate[m]), p, nbins))
        for node, rows in _rows_at(partial[m], codes, nbins, np.flatnonzero(w), evaluate[m]):
            found[:, evaluate[m].index(node)] = _histogram(codes, nbins, rows, sums, allowed[m])
        return found

    def run(block: tuple) -> dict:
        out = {}
        for m in range(len(states)):
            if evaluate[m]:
                start = time.perf_counter()
                found = histograms(m, block)
                out[m] = (found, time.perf_counter() - start)
        return out

    return run


def _added(one: tuple[np.ndarray, float], other: tuple[np.ndarray, float]) -> tuple[np.ndarray, float]:
    """Sums of a model's histograms and seconds in two blocks."""
    return one[0] + other[0], one[1] + other[1]


def _compact(values: np.ndarray) -> np.ndarray:
    """``values`` in one byte each where that loses nothing."""
    with np.errstate(invalid="ignore"):
        small = values.astype(np.uint8)
    return small if np.array_equal(small, values) else values


class _SharedBlocks:
    """Blocks spread over the executors, with the margins of all models; a pass is a Spark job."""

    def __init__(self, blocks: RDD, bases: list[float], bagged: bool):
        def carried(block: tuple) -> tuple:
            codes, y, w, ids = block
            return codes, y, w, ids if bagged else None, np.tile(np.reshape(bases, (-1, 1)), len(y))

        self.blocks = blocks.map(carried).cache()
        self.earlier: RDD | None = None
        self.turn = 0

    def total(self, work: Callable[[tuple], dict], models: int) -> dict:
        """Sums of what ``work`` finds in every block for each of so many models, which are added up side by side."""
        tasks = min(models, self.blocks.context.defaultParallelism)
        found = self.blocks.flatMap(lambda block: work(block).items()).reduceByKey(_added, tasks).collectAsMap()
        if self.earlier is not None:
            self.earlier.unpersist()
            self.earlier = None
        return found

    def advance(self, step: Callable[[tuple], tuple]) -> None:
        """Take ``step`` on every block; the next pass does it."""
        self.turn += 1
        self.earlier, self.blocks = self.blocks, self.blocks.map(step).cache()
        if self.turn % CHECKPOINT_EVERY == 0:
            self.blocks.checkpoint()


def _totals(hist: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Gradient, Hessian and weight of a node, which every counted measure adds up to."""
    return hist[:, np.argmax(allowed)].sum(axis=1)


def _best_split(hist: np.ndarray, params: BoostParams, allowed: np.ndarray):
    """(gain, feature, bin, left stats, right stats) of the best split of one node's histogram."""
    g, h, c = hist  # each (p, bins)
    G, H, C = _totals(hist, allowed)
    gl, hl, cl = np.cumsum(g, axis=1), np.cumsum(h, axis=1), np.cumsum(c, axis=1)
    gr, hr, cr = G - gl, H - hl, C - cl
    lam = params.l2
    if params.second_order_gain:
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = gl ** 2 / (hl + lam) + gr ** 2 / (hr + lam) - G ** 2 / (H + lam)
    else:
        with np.errstate(divide="ignore", invalid="ignore"):
            ml, mr = -gl / np.maximum(cl, 1e-12), -gr / np.maximum(cr, 1e-12)
            gain = cl * cr / max(C, 1e-12) * (ml - mr) ** 2
    ok = (cl >= params.min_child_rows) & (cr >= params.min_child_rows)
    ok &= (hl >= params.min_child_hessian) & (hr >= params.min_child_hessian)
    ok &= allowed[:, None]
    gain = np.where(ok & np.isfinite(gain), gain, -np.inf)
    j, b = np.unravel_index(np.argmax(gain), gain.shape)
    best = gain[j, b]
    if not np.isfinite(best) or best <= 1e-12:
        return None
    return float(best), int(j), int(b), (gl[j, b], hl[j, b]), (gr[j, b], hr[j, b])


def _leaf_value(gsum: float, hsum: float, params: BoostParams) -> float:
    return -gsum / (hsum + params.l2) if hsum + params.l2 > 0 else 0.0


class BoostedModel:
    """Fitted trees over binned measures; scoring runs in Arrow-batched tasks."""

    def __init__(self, state: ModelState, cuts: list, features: list[str]):
        self.state = state
        self.cuts = [np.asarray(c, float) for c in cuts]
        self.features = features
        p = len(features)
        imp = np.zeros(p)
        for t in state.trees:
            for f, gval in zip(t.feature, t.gain):
                if f >= 0:
                    imp[f] += gval
        self.featureImportances = imp / imp.sum() if imp.sum() > 0 else imp
        self.split_counts = [sum(1 for t in state.trees for f in t.feature if f == j) for j in range(p)]

    def margin(self, x: np.ndarray) -> np.ndarray:
        xb = np.column_stack([np.searchsorted(self.cuts[j], x[:, j], side="right") for j in range(x.shape[1])])
        out = np.full(x.shape[0], self.state.base)
        for t in self.state.trees:
            arr = t.arrays()
            out += self.state.params.learning_rate * arr[4][route(arr, xb)]
        return out

    def transform(self, df: DataFrame, keep: list[str], out: str = "probability") -> DataFrame:
        model, cols = self, list(self.features)
        fields = ", ".join(f"{df.schema[c].name} {df.schema[c].dataType.simpleString()}" for c in keep)
        schema = (fields + ", " if fields else "") + f"{out} double"
        logistic = self.state.params.loss == "logistic"

        def run(batches):
            for b in batches:
                x = np.column_stack([b.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in cols])
                mg = model.margin(x)
                val = 1.0 / (1.0 + np.exp(-mg)) if logistic else mg
                yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [pa.array(val)], names=[*keep, out])

        return df.select(*keep, *[c for c in cols if c not in keep]).mapInArrow(run, schema)


@dataclass
class BinnedRows:
    """Training rows cut into bins, for any number of fits."""

    blocks: RDD
    rows: int
    features: list[str]
    cuts: list
    weights: list[str]
    means: dict[str, float]  # weighted mean label per weight column


def bin_rows(df: DataFrame, features: list[str], label: str, weights: list[str], id_col: str, bins: int = 64,
             cuts: list | None = None) -> BinnedRows:
    """Prepare ``df`` for ``fit_binned``.

    ``weights`` names non-negative columns (0 leaves a row out).  ``id_col`` is
    a unique integer row key used for seeded bagging draws.  ``cuts`` (bin
    edges per measure) default to approximate quantiles of the rows.
    """
    p = len(features)
    renamed = [F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(features)]
    selected = df.select(F.col(id_col).cast("long").alias("_id"), *renamed, F.col(label).cast("double").alias("_y"),
                         *[F.col(w).cast("double").alias(w) for w in weights])
    rows = selected.count()
    # Checkpointed, so later jobs read a short lineage, and sized so each task holds a bounded share.
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = 1 if rows <= ROWS_PER_TASK else cores * math.ceil(rows / ROWS_PER_BLOCK / cores)
    data = selected.repartition(blocks).checkpoint()
    if cuts is None:
        cuts = _quantiles(data.select(*[f"x{j}" for j in range(p)]), bins)
    stats = data.agg(*[F.sum(F.col(w) * F.col("_y")).alias(f"s{i}") for i, w in enumerate(weights)],
                     *[F.sum(F.col(w)).alias(f"n{i}") for i, w in enumerate(weights)]).first()
    means = {w: (stats[f"s{i}"] or 0.0) / max(stats[f"n{i}"] or 0.0, 1e-12) for i, w in enumerate(weights)}
    binned = _blocks(data, cuts, weights)
    return BinnedRows(binned.cache() if rows <= ROWS_PER_TASK else binned, rows, list(features), cuts, weights, means)


def fit_binned(data: BinnedRows, specs: list[tuple[BoostParams, str]]) -> list[BoostedModel]:
    """Fit a boosted model for each pair of parameters and weight column.

    Each model's ``state.seconds`` is the time that its own fit took; where
    models share passes, their histograms' times divide the whole.
    """
    states = []
    for number, (params, w) in enumerate(specs):
        base = data.means[w]
        if params.loss == "logistic":
            mean = min(max(base, 1e-6), 1 - 1e-6)
            base = math.log(mean / (1 - mean))
        states.append(ModelState(params, base, number))
    nbins = _bins(data.cuts)
    weight_index = [data.weights.index(w) for _, w in specs]
    if data.rows <= ROWS_PER_TASK:
        states = _fit_apart(data.blocks, states, len(data.features), nbins, weight_index)
    else:
        start = time.perf_counter()
        shared = _SharedBlocks(data.blocks, [s.base for s in states], any(s.params.subsample < 1.0 for s in states))
        _fit_together(shared, states, len(data.features), nbins, weight_index)
        shared.blocks.unpersist()
        scale = (time.perf_counter() - start) / max(sum(s.seconds for s in states), 1e-12)
        for s in states:
            s.seconds *= scale
    return [BoostedModel(s, data.cuts, list(data.features)) for s in states]


def fit_many(df: DataFrame, features: list[str], label: str, specs: list[tuple[BoostParams, str]],
             id_col: str, bins: int = 64, cuts: list | None = None) -> list[BoostedModel]:
    """``bin_rows`` and ``fit_binned`` in one call."""
    weights = list(dict.fromkeys(w for _, w in specs))
    data = bin_rows(df, features, label, weights, id_col, bins, cuts)
    models = fit_binned(data, specs)
    data.blocks.unpersist()
    return models


def _allowed(state: ModelState, turn: int, p: int) -> np.ndarray:
    """Which measures may split in a round: a seeded draw from the model's own."""
    own = np.arange(p) if state.params.measures is None else np.asarray(state.params.measures, int)
    k = max(1, int(round(state.params.colsample * len(own))))
    if k < len(own):
        own = np.random.default_rng([state.params.seed, turn, state.number]).permutation(own)[:k]
    return np.isin(np.arange(p), own)


def _fit_apart(blocks: RDD, states: list[ModelState], p: int, nbins: int, weight_index: list[int]) -> list[ModelState]:
    """Fit every model in a task of its own, which gets the only block; it has ``ROWS_PER_TASK`` rows at most."""
    def fit(pair: tuple) -> ModelState:
        state, (codes, y, w, ids) = pair
        start = time.perf_counter()
        own = w[weight_index[state.number]]
        used = np.flatnonzero(own)
        _fit_alone(state, codes.take(used, axis=1), y[used], own[used], ids[used], p, nbins)
        state.seconds = time.perf_counter() - start
        return state

    # With no rows there is no block, and the models stay without trees.
    fitted = blocks.context.parallelize(states, max(len(states), 1)).cartesian(blocks).map(fit).collect()
    return sorted(fitted, key=lambda state: state.number) or states


def _fit_alone(state: ModelState, codes: np.ndarray, y: np.ndarray, w: np.ndarray, ids: np.ndarray, p: int, nbins: int) -> None:
    """Grow all rounds of one model on rows in memory."""
    prm = state.params
    margin = np.full(len(y), state.base)
    for turn in range(prm.rounds if len(y) else 0):
        used = w
        if prm.subsample < 1.0:
            used = np.where(bag_mask(ids, prm.seed, turn // max(prm.bag_every, 1), prm.subsample), w, 0)
        state.features.append(_allowed(state, turn, p))
        tree, leaves = _grow_alone(codes, _sums(prm.loss, y, margin, used), state.features[-1], prm, nbins)
        state.trees.append(tree)
        for node, rows in leaves:
            margin[rows] += prm.learning_rate * tree.value[node]


def _grow_alone(codes: np.ndarray, sums: list[np.ndarray], allowed: np.ndarray, prm: BoostParams,
                nbins: int) -> tuple[BTree, list[tuple[int, np.ndarray]]]:
    """One tree, always splitting the leaf with the largest gain, and the rows of each leaf."""
    tree, leaves = BTree(), {}
    splittable: list[tuple] = []

    def histogram(rows: np.ndarray) -> np.ndarray:
        return _histogram(codes, nbins, rows, lambda part: [v.take(part) for v in sums], allowed)

    def add(rows: np.ndarray, depth: int, totals: tuple, hist: np.ndarray | None) -> int:
        node = tree.add()
        leaves[node] = rows
        tree.value[node] = _leaf_value(*totals, prm)
        if hist is not None and (split := _best_split(hist, prm, allowed)):
            heapq.heappush(splittable, (-split[0], node, split[1:], depth, hist))
        return node

    everything = np.arange(codes.shape[1])
    add(everything, 0, (sums[0].sum(), sums[1].sum()), histogram(everything) if prm.max_depth != 0 else None)
    while splittable and (prm.max_leaves is None or len(leaves) < prm.max_leaves):
        gain, node, (j, b, *totals), depth, hist = heapq.heappop(splittable)
        rows = leaves.pop(node)
        goes_left = _goes_left(codes, nbins, j, b, rows)
        left, right = rows[goes_left], rows[~goes_left]
        hists = None, None
        if depth + 1 != prm.max_depth:
            smaller = histogram(min(left, right, key=len))
            hists = (smaller, hist - smaller) if len(left) <= len(right) else (hist - smaller, smaller)
        tree.feature[node], tree.bin[node], tree.gain[node] = j, b, -gain
        tree.left[node], tree.right[node] = (add(*child) for child in zip((left, right), (depth + 1,) * 2, totals, hists))
    return tree, list(leaves.items())


def _fit_together(blocks: _SharedBlocks, states: list[ModelState], p: int, nbins: int, weight_index: list[int]) -> None:
    """Grow all rounds of the models, which share every pass."""
    max_rounds = max((s.params.rounds for s in states), default=0)
    for r in range(max_rounds):
        active = [m for m, s in enumerate(states) if len(s.trees) < s.params.rounds]
        bagging = [(s.params.seed, r // max(s.params.bag_every, 1), s.params.subsample) if s.params.subsample < 1.0 else None
                   for s in states]
        for m in active:
            states[m].current = BTree()
            states[m].current.add()
            states[m].features.append(_allowed(states[m], r, p))
        _grow_round(blocks, states, active, p, nbins, weight_index, bagging)
        for m in active:
            states[m].trees.append(states[m].current)
            states[m].current = None
        if r + 1 < max_rounds:
            blocks.advance(_advance_fn([(m, states[m].trees[-1]) for m in active], [s.params.learning_rate for s in states], nbins))


def _evaluate(blocks, states, p, nbins, weight_index, bagging, evaluate):
    summed = blocks.total(_pass_fn(p, nbins, states, evaluate, weight_index, bagging), sum(map(bool, evaluate)))
    result = {}
    for m, nodes in enumerate(evaluate):
        if not nodes:
            continue
        h, seconds = summed.get(m, (np.zeros((3, len(nodes), p, nbins)), 0.0))
        states[m].seconds += seconds
        for i, node in enumerate(nodes):
            result[(m, node)] = h[:, i]
    return result


@dataclass
class _Growth:
    """Per-model growth state within one round."""

    depth: dict = field(default_factory=lambda: {0: 0})
    split: dict = field(default_factory=dict)       # evaluated node -> best split or None
    pending: list = field(default_factory=lambda: [0])
    parent: dict = field(default_factory=dict)
    hists: dict = field(default_factory=dict)       # evaluated node -> histogram, until its children have theirs
    done: bool = False


def _expand(tree: BTree, node: int, split, g: _Growth, prm: BoostParams | None = None) -> None:
    """Split ``node``; children at the depth limit take their values from the split statistics."""
    gain, j, b, (gl, hl), (gr, hr) = split
    tree.feature[node], tree.bin[node], tree.gain[node] = j, b, gain
    left, right = tree.add(), tree.add()
    tree.left[node], tree.right[node] = left, right
    g.depth[left] = g.depth[right] = g.depth[node] + 1
    g.parent[left] = g.parent[right] = node
    if prm is not None and prm.max_depth is not None and g.depth[left] >= prm.max_depth:
        tree.value[left], tree.value[right] = _leaf_value(gl, hl, prm), _leaf_value(gr, hr, prm)
        return
    g.pending.extend([left, right])


def _smaller(tree: BTree, node: int, hist: np.ndarray) -> int:
    """The child of a split node that has fewer rows."""
    rows = hist[2, tree.feature[node]]
    left = rows[: tree.bin[node] + 1].sum()
    return tree.left[node] if 2 * left <= rows.sum() else tree.right[node]


def _grow_round(blocks, states, active, p, nbins, weight_index, bagging):
    """Grow the current tree of every active model, sharing every pass."""
    grow = {m: _Growth() for m in active}
    while True:
        evaluate = [[] for _ in states]
        for m in active:
            if not grow[m].done and grow[m].pending:
                g, tree = grow[m], states[m].current
                evaluate[m] = [n for n in g.pending if n == 0 or n == _smaller(tree, g.parent[n], g.hists[g.parent[n]])]
        if not any(evaluate):
            break
        hists = _evaluate(blocks, states, p, nbins, weight_index, bagging, evaluate)
        for m in active:
            if not evaluate[m]:
                continue
            s, prm, tree, g = states[m], states[m].params, states[m].current, grow[m]
            for node in evaluate[m]:
                g.hists[node] = hists[(m, node)]
                if node:
                    parent = g.parent[node]
                    other = tree.left[parent] + tree.right[parent] - node
                    g.hists[other] = g.hists.pop(parent) - g.hists[node]
            for node in g.pending:
                hist = g.hists[node]
                can = prm.max_depth is None or g.depth[node] < prm.max_depth
                g.split[node] = _best_split(hist, prm, s.features[-1]) if can else None
                tree.value[node] = _leaf_value(*_totals(hist, s.features[-1])[:2], prm)
            g.pending = []
            if prm.max_leaves is None:
                for node in [n for n, sp in g.split.items() if sp is not None and tree.feature[n] < 0]:
                    _expand(tree, node, g.split[node], g, prm)
                g.split = {n: sp for n, sp in g.split.items() if tree.feature[n] < 0}
            else:
                _best_first_step(tree, g, prm)
            if not g.pending:
                g.done = True


def _best_first_step(tree: BTree, g: _Growth, prm: BoostParams) -> None:
    """Split all leaves that best-first growth may choose; once their children are known, keep only the chosen ones.

    Unknown children are left out of the choice.  They could only take the place
    of leaves that are in it, so no split is missed.
    """
    chosen, unknown = set(), []
    leaves = [(-g.split[0][0], 0)] if g.split[0] else []
    while leaves and len(chosen) + 1 < prm.max_leaves:
        _, node = heapq.heappop(leaves)
        chosen.add(node)
        if tree.feature[node] < 0:
            unknown.append(node)
            continue
        for child in (tree.left[node], tree.right[node]):
            if g.split[child]:
                heapq.heappush(leaves, (-g.split[child][0], child))
    for node in unknown:
        _expand(tree, node, g.split[node], g)
    if not unknown:
        for node in np.flatnonzero(np.asarray(tree.feature) >= 0).tolist():
            if node not in chosen:
                tree.feature[node], tree.left[node], tree.right[node] = -1, -1, -1


def tree_rows(model: BoostedModel) -> list[tuple]:
    """(tree, node, feature, bin, left, right, value) rows of every tree, for saving."""
    return [
        (t, i, int(f), int(b), int(lf), int(rt), float(v))
        for t, tree in enumerate(model.state.trees)
        for i, (f, b, lf, rt, v) in enumerate(zip(tree.feature, tree.bin, tree.left, tree.right, tree.value))
    ]


def from_rows(rows, params: BoostParams, base: float, cuts: list, features: list[str]) -> BoostedModel:
    state = ModelState(params, base)
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        while len(state.trees) <= r[0]:
            state.trees.append(BTree())
        t = state.trees[r[0]]
        t.feature.append(r[2])
        t.bin.append(r[3])
        t.left.append(r[4])
        t.right.append(r[5])
        t.value.append(r[6])
        t.gain.append(0.0)
    return BoostedModel(state, cuts, features)

"""Forests of classification trees grown to purity, which stay on the executors.

Every split draws some measures among those not constant in the node and keeps
the cut with the largest Gini decrease.  Cuts are either all edges of the
measures' quantile bins (random forests, single trees) or one threshold per
measure, uniform between the node's minimum and maximum (extremely randomised
trees; Geurts, Ernst and Wehenkel, 2006).  Measures are compared in single
precision.

Nodes of more than ``local_rows`` rows are split by distributed passes, one
level of all trees at a time, in which the driver gets only the chosen splits.
The rows of each smaller node then go to one task, which grows the subtree below
it.  A fully grown forest has about as many nodes as the training rows allow, so
subtrees of large tables are written to the shared folder, and rows to be scored
are sent to the subtrees that they reach.  The driver holds the upper nodes
alone.  Forests of small tables are kept in memory.

Draws depend on the seed, the tree and the node's place in it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nodewatch.models.boosting import _mix
from nodewatch.session import ensure_checkpoint_dir, shared_work_dir

LOCAL_ROWS = 500_000
ROWS_PER_BLOCK = 50_000
ROWS_IN_MEMORY = 2_000_000  # rows times trees up to which a forest is kept in memory
NODES_IN_MEMORY = 1_000_000
BINS = 64
SUBTREE = ("tree int, node long, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
           "value array<double>, gains array<double>")
_SUBTREE = pa.schema([("tree", pa.int32()), ("node", pa.int64()), ("feature", pa.list_(pa.int32())),
                      ("threshold", pa.list_(pa.float64())), ("left", pa.list_(pa.int32())), ("right", pa.list_(pa.int32())),
                      ("value", pa.list_(pa.float64())), ("gains", pa.list_(pa.float64()))])
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])


@dataclass(frozen=True)
class Rule:
    """How trees choose their rows and splits."""

    measures: int  # drawn for each split
    seed: int
    bootstrap: bool = False
    cuts: tuple | None = None  # bin edges of each measure; None: thresholds are drawn


@dataclass
class Tree:
    """Nodes as parallel lists; leaves have feature -1.  ``value`` is the share of class 1."""

    feature: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def add(self, value: float) -> int:
        for column, item in zip((self.feature, self.threshold, self.left, self.right, self.value), (-1, 0.0, -1, -1, value)):
            column.append(item)
        return len(self.feature) - 1

    def arrays(self) -> tuple:
        return (np.asarray(self.feature, np.int32), np.asarray(self.threshold, float), np.asarray(self.left, np.int32),
                np.asarray(self.right, np.int32), np.asarray(self.value, float))


def _route(arrays: tuple, columns: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches; ``columns`` has a line per measure."""
    feature, threshold, left, right, _ = arrays
    at = np.zeros(columns.shape[1], dtype=np.int64)
    rows = np.arange(len(at)) if feature[0] >= 0 else np.empty(0, np.int64)
    while len(rows):
        node = at[rows]
        node = np.where(columns[feature[node], rows] <= threshold[node], left[node], right[node])
        at[rows] = node
        rows = rows[feature[node] >= 0]
    return at


def _child_keys(keys: np.ndarray) -> np.ndarray:
    """Keys of the left and right children, side by side, that seed their draws."""
    with np.errstate(over="ignore"):
        return _mix(np.repeat(keys * np.uint64(2), 2) + np.tile(np.array([0, 1], np.uint64), len(keys)))


def _root_key(seed: int, tree: int) -> np.ndarray:
    return _mix(np.array([(seed * 1_000_003 + tree) & 0xFFFFFFFFFFFFFFFF], np.uint64))


def _copies(seed: int, tree: int, ids: np.ndarray) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample."""
    u = (_mix(ids.astype(np.uint64) ^ _mix(_root_key(seed, tree))[0]) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(_POISSON, u, side="right").astype(np.uint8)


def _bounds(columns: np.ndarray, order: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of every measure in each node, whose rows lie together in ``order``."""
    lows, highs = [], []
    for column in columns:
        values = column.take(order)
        lows.append(np.minimum.reduceat(values, starts))
        highs.append(np.maximum.reduceat(values, starts))
    return np.column_stack(lows), np.column_stack(highs)


def _draws(keys: np.ndarray, p: int) -> np.ndarray:
    """A random number for each measure in each node: the smallest are tried first."""
    with np.errstate(over="ignore"):
        return _mix(keys[:, None] ^ _mix(np.arange(1, p + 1, dtype=np.uint64)))


def _threshold(draws: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A threshold uniform between ``low`` and ``high`` for each draw."""
    low = low.astype(float)
    return low + (_mix(draws) >> np.uint64(11)) / float(1 << 53) * (high - low)


def _tries(keys: np.ndarray, low: np.ndarray, high: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Measures to try in each node (-1 where too few vary), and a threshold for each."""
    draws, varies = _draws(keys, low.shape[1]), high > low
    chosen = np.lexsort([draws, ~varies], axis=1)[:, :rule.measures]
    draws, low, high, varies = (np.take_along_axis(a, chosen, 1) for a in (draws, low, high, varies))
    return np.where(varies, chosen, -1), _threshold(draws, low, high)


def _sums(values: np.ndarray, node: np.ndarray, starts: np.ndarray, weight: np.ndarray, positive: np.ndarray,
          threshold: np.ndarray | None) -> np.ndarray:
    """Rows and class-1 rows of each node left of its threshold, or by bin where there is none."""
    if threshold is not None:
        left = values <= threshold[node]
        return np.stack([np.add.reduceat(weight * left, starts), np.add.reduceat(positive * left, starts)])[:, :, None]
    cell = node * BINS + values
    return np.stack([np.bincount(cell, w, len(starts) * BINS).reshape(-1, BINS) for w in (weight, positive)])


def _impurity(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    return 2 * positive * (rows - positive) / np.maximum(rows, 1)


def _cut(sums: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, ...]:
    """Best cut of each node by ``_sums``: Gini decrease (-1: none), its bin, and rows and class-1 rows left of it."""
    left, left_positive = np.cumsum(sums, axis=2)
    decrease = _impurity(rows, positive)[:, None] - _impurity(left, left_positive) - _impurity(
        rows[:, None] - left, positive[:, None] - left_positive)
    decrease = np.where((left > 0) & (left < rows[:, None]), np.maximum(decrease, 0), -1)
    best = decrease.argmax(axis=1)
    at = np.arange(len(rows)), best
    return decrease[at], best, left[at], left_positive[at]


def _best(sums: np.ndarray, feature: np.ndarray, threshold: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """The best of all tried measures in each node: decrease, measure, bin or threshold, rows and class-1 rows left."""
    best = np.full((5, len(rows)), -1.0)
    for c, totals in enumerate(sums):
        decrease, place, left, left_positive = _cut(totals, rows, positive)
        place = threshold[:, c] if totals.shape[2] == 1 else place
        better = (decrease > best[0]) & (feature[:, c] >= 0)
        best = np.where(better, np.stack([decrease, feature[:, c], place, left, left_positive]), best)
    return best


def _split(columns: np.ndarray, order: np.ndarray, sizes: np.ndarray, weight: np.ndarray, positive: np.ndarray,
           keys: np.ndarray, rows: np.ndarray, ones: np.ndarray, rule: Rule) -> np.ndarray:
    """Decrease (-1: none), measure, and bin or threshold of each node's best split; ``order`` has the rows node by node."""
    draws, best = _draws(keys, len(columns)), np.full((3, len(keys)), -1.0)
    ranked, tried, at = np.argsort(draws, axis=1, kind="stable"), np.zeros(len(keys), int), np.arange(len(keys))
    values_of, length = columns.reshape(-1), columns.shape[1]
    node = np.repeat(at, sizes)
    for turn in range(len(columns)):
        short = tried[at] < rule.measures
        if not short.all():
            kept = short[node]
            order, weight, positive, at, sizes = order[kept], weight[kept], positive[kept], at[short], sizes[short]
            node = np.repeat(np.arange(len(at)), sizes)
        if not len(at):
            break
        feature, starts, threshold = ranked[at, turn], np.cumsum(sizes) - sizes, None
        values = values_of.take((feature * length)[node] + order)
        if rule.cuts is None:
            low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
            threshold = _threshold(draws[at, feature], low, high)
        decrease, place, _, _ = _cut(_sums(values, node, starts, weight, positive, threshold), rows[at], ones[at])
        better = decrease > best[0, at]
        best[:, at[better]] = np.stack([decrease, feature, place if threshold is None else threshold])[:, better]
        tried[at] += decrease >= 0 if threshold is None else high > low
    return best


def _grow(columns: np.ndarray, y: np.ndarray, weight: np.ndarray, key: np.ndarray, rule: Rule) -> dict:
    """Grow the subtree of one node's rows, a level at a time."""
    order, starts, keys = np.arange(len(y)), np.array([0]), key
    levels, gains, nodes = [], np.zeros(len(columns)), 1
    while len(starts):
        sizes = np.diff(np.append(starts, len(order)))
        w = weight.take(order).astype(float)
        positive = w * y.take(order)
        rows, ones = np.add.reduceat(w, starts), np.add.reduceat(positive, starts)
        level = [np.full(len(starts), -1, np.int32), np.zeros(len(starts)), np.full(len(starts), -1, np.int32),
                 np.full(len(starts), -1, np.int32), ones / rows]
        levels.append(level)
        inner = np.flatnonzero((ones > 0) & (ones < rows))

        def only(kept: np.ndarray) -> tuple:
            """Rows and nodes without those of other nodes."""
            mask = np.zeros(len(sizes), bool)
            mask[kept] = True
            chosen = np.repeat(mask, sizes)
            return order[chosen], w[chosen], positive[chosen], sizes[kept]

        if not len(inner):
            break
        order, w, positive, sizes = only(inner)
        keys, rows, ones = keys[inner], rows[inner], ones[inner]
        gain, chosen, place = _split(columns, order, sizes, w, positive, keys, rows, ones, rule)
        split = np.flatnonzero(gain >= 0)
        if not len(split):
            break
        order, w, positive, sizes = only(split)
        starts, inner, keys = np.cumsum(sizes) - sizes, inner[split], keys[split]
        gain, chosen, place = gain[split], chosen[split].astype(int), place[split]
        gains += np.bincount(chosen, gain, len(columns))
        level[0][inner] = chosen
        level[1][inner] = place if rule.cuts is None else [rule.cuts[f][int(b)] for f, b in zip(chosen, place)]
        level[2][inner] = nodes + 2 * np.arange(len(split))
        level[3][inner] = level[2][inner] + 1
        nodes += 2 * len(split)
        # Left rows of a node move before its right ones, in the order that they have.
        node = np.repeat(np.arange(len(starts)), sizes)
        left = columns[chosen[node], order] <= place[node]
        lefts = np.add.reduceat(left.astype(np.int64), starts)
        before = np.cumsum(left) - left
        before -= before[starts][node]
        goal = starts[node] + np.where(left, before, lefts[node] + np.arange(len(order)) - starts[node] - before)
        moved = np.empty_like(order)
        moved[goal] = order
        order, keys = moved, _child_keys(keys)
        starts = np.column_stack([starts, starts + lefts]).ravel()
    return dict(zip(("feature", "threshold", "left", "right", "value"), (np.concatenate(c) for c in zip(*levels))), gains=gains)


def _blocks(df: DataFrame, features: list[str], label: str, cuts: tuple | None) -> DataFrame:
    """Rows as blocks of one line per measure: values in single precision, or bins where ``cuts`` are given."""
    names = [f"x{i}" for i in range(len(features))]
    columns = [F.col(c).cast("float").alias(n) for c, n in zip(features, names)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, parts, rows = TaskContext.get().partitionId() << 40, [], 0

        def block() -> pa.RecordBatch:
            x, y = (np.concatenate(p, axis=-1) for p in zip(*parts))
            return pa.RecordBatch.from_pydict({"first": [first], "rows": [rows], "ones": [int(y.sum())], "x": [x.tobytes()], "y": [y.tobytes()]})

        for batch in batches:
            x = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
            if cuts is not None:
                x = [np.searchsorted(edges, column).astype(np.uint8) for edges, column in zip(cuts, x)]
            parts.append((np.stack(x), batch.column("_y").to_numpy(zero_copy_only=False).astype(np.uint8)))
            rows += batch.num_rows
            if rows >= ROWS_PER_BLOCK:
                yield block()
                first, parts, rows = first + rows, [], 0
        if rows:
            yield block()

    return df.select(*columns, F.col(label).cast("int").alias("_y")).mapInArrow(
        pack, "first long, rows long, ones long, x binary, y binary")


def _opened(batches: Iterator[pa.RecordBatch], p: int, binned: bool) -> Iterator[tuple]:
    """First row id, measures and labels of every block."""
    for batch in batches:
        for first, x, y in zip(*(batch.column(c).to_pylist() for c in ("first", "x", "y"))):
            yield first, np.frombuffer(x, np.uint8 if binned else np.float32).reshape(p, -1), np.frombuffer(y, np.uint8)


class _Upper:
    """The nodes of one tree above its subtrees, and those still to be split."""

    def __init__(self, mean: float, rows: int, key: np.ndarray, p: int):
        self.tree, self.cells, self.gains = Tree(), [0.0], np.zeros(p)
        self.tree.add(mean)
        self.open = {0: (rows, key[0])}  # rows and key of each node with both classes

    def arrays(self) -> tuple:
        """Arrays that route training rows, whose measures may be bins."""
        return (self.tree.arrays()[0], np.asarray(self.cells, float), *self.tree.arrays()[2:])


def _at_nodes(upper: tuple, wanted: np.ndarray, columns: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a tree that reach ``wanted`` nodes, node by node, with the places of these nodes and where they start."""
    place = np.full(len(upper[0]), -1)
    place[wanted] = np.arange(len(wanted))
    place = place[_route(upper, columns)]
    rows = np.flatnonzero((place >= 0) & (weight > 0))
    rows = rows[np.argsort(place[rows], kind="stable")]
    present, starts = np.unique(place[rows], return_index=True)
    return rows, present, starts


def _weight(rule: Rule, tree: int, first: int, rows: int) -> np.ndarray:
    return _copies(rule.seed, tree, first + np.arange(rows)) if rule.bootstrap else np.ones(rows, np.uint8)


def _split_level(blocks: DataFrame, uppers: list[_Upper], local_rows: int, p: int, rule: Rule) -> bool:
    """Split all nodes of more than ``local_rows`` rows once; false where there are none."""
    large = {t: np.array([n for n, (rows, _) in u.open.items() if rows > local_rows]) for t, u in enumerate(uppers)}
    large = {t: nodes for t, nodes in large.items() if len(nodes)}
    if not large:
        return False
    arrays = {t: uppers[t].arrays() for t in large}
    binned = rule.cuts is not None

    def total(work: Callable, merge: Callable, finish: Callable) -> dict[int, np.ndarray]:
        """What ``work`` finds for each tree in all blocks, put together by ``merge`` and reduced by ``finish``."""
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, np.ndarray] = {}
            for first, x, y in _opened(batches, p, binned):
                for t, nodes in large.items():
                    weight = _weight(rule, t, first, len(y))
                    rows, present, starts = _at_nodes(arrays[t], nodes, x, weight)
                    if len(rows):
                        new = work(t, x, rows, present, starts, weight.take(rows).astype(float), y.take(rows))
                        found[t] = merge(found[t], new) if t in found else new
            for t, values in found.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "part": [values.tobytes()]})

        def added(table: pa.Table) -> pa.Table:
            t, values = table.column("tree")[0].as_py(), None
            for item in table.column("part"):
                new = np.frombuffer(item.as_py())
                values = new if values is None else merge(values, new)
            return pa.table({"tree": pa.array([t], pa.int32()), "part": [finish(t, values).tobytes()]})

        schema = "tree int, part binary"
        return {r["tree"]: np.frombuffer(r["part"]) for r in blocks.mapInArrow(part, schema).groupBy("tree").applyInArrow(added, schema).collect()}

    def extent(t, x, rows, present, starts, w, y):
        out = np.full((len(large[t]), 2 * p + 2), np.inf)
        out[:, 2 * p:] = 0
        low, high = _bounds(x, rows, starts)
        out[present] = np.column_stack([low, -high.astype(float), np.add.reduceat(w, starts), np.add.reduceat(w * y, starts)])
        return out.ravel()

    def wider(one, other):
        one, other = one.reshape(-1, 2 * p + 2), other.reshape(-1, 2 * p + 2)
        return np.column_stack([np.minimum(one[:, :2 * p], other[:, :2 * p]), one[:, 2 * p:] + other[:, 2 * p:]]).ravel()

    extents = {t: e.reshape(-1, 2 * p + 2) for t, e in total(extent, wider, lambda t, values: values).items()}
    draws = {}
    for t, e in extents.items():
        keys = np.array([uppers[t].open[n][1] for n in large[t]], np.uint64)
        draws[t] = (*_tries(keys, e[:, :p], -e[:, p:2 * p], rule), e[:, 2 * p], e[:, 2 * p + 1])

    def counts(t, x, rows, present, starts, w, y):
        feature, threshold = draws[t][0][present], draws[t][1][present]
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        out = np.zeros((feature.shape[1], 2, len(large[t]), BINS if binned else 1))
        for c in range(feature.shape[1]):
            values = x[np.maximum(feature[:, c], 0)[node], rows]
            out[c][:, present] = _sums(values, node, starts, w, w * y, None if binned else threshold[:, c])
        return out.ravel()

    def decide(t, values):
        feature, threshold, rows, ones = draws[t]
        return _best(values.reshape(feature.shape[1], 2, len(rows), -1), feature, threshold, rows, ones)

    for t, best in total(counts, np.add, decide).items():
        upper, tree = uppers[t], uppers[t].tree
        _, _, rows, ones = draws[t]
        for i, (gain, feature, place, left, left_ones) in enumerate(best.reshape(5, -1).T):
            node = int(large[t][i])
            _, key = upper.open.pop(node)
            tree.value[node] = ones[i] / max(rows[i], 1)
            if gain < 0 or not 0 < ones[i] < rows[i]:
                continue
            upper.gains[int(feature)] += gain
            upper.cells[node] = place
            tree.feature[node] = int(feature)
            tree.threshold[node] = place if rule.cuts is None else float(rule.cuts[int(feature)][int(place)])
            for side, n, n1, k in zip((tree.left, tree.right), (left, rows[i] - left), (left_ones, ones[i] - left_ones),
                                      _child_keys(np.array([key], np.uint64))):
                side[node] = tree.add(n1 / n)
                upper.cells.append(0.0)
                if 0 < n1 < n:
                    upper.open[side[node]] = (n, k)
    return True


def _distinct(blocks: DataFrame, p: int) -> list[np.ndarray] | None:
    """All values of every measure in order, or None where one has too many for 16 bits."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x, _ in _opened(batches, p, False):
            for i, column in enumerate(x):
                own = np.unique(column)
                yield pa.RecordBatch.from_pydict({"measure": pa.array(np.full(len(own), i, np.int32)), "value": pa.array(own)})

    values = blocks.mapInArrow(found, "measure int, value float").distinct().persist()
    most = values.groupBy("measure").count().agg(F.max("count")).first()[0] or 0
    table = values.toArrow() if most <= 1 << 16 else None
    values.unpersist()
    if table is None:
        return None
    measure, value = (table.column(c).to_numpy() for c in ("measure", "value"))
    return [np.sort(value[measure == i]) for i in range(p)]


def _subtrees(blocks: DataFrame, uppers: list[_Upper], tasks: int, p: int, rule: Rule, values: list[np.ndarray] | None) -> DataFrame:
    """A row for each open node with the subtree below it, grown from all its rows in one task.

    Rows are sent with the places of their measures in ``values``, where these are given.
    """
    opened = {t: np.array(list(u.open)) for t, u in enumerate(uppers) if u.open}
    stored = np.dtype(np.uint8 if rule.cuts is not None else np.float32 if values is None else np.uint16)
    arrays = {t: uppers[t].arrays() for t in opened}
    keys = {(t, int(n)): uppers[t].open[int(n)][1] for t, nodes in opened.items() for n in nodes}
    binned = rule.cuts is not None

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, x, y in _opened(batches, p, binned):
            sent = x if values is None else np.stack([np.searchsorted(v, column) for v, column in zip(values, x)]).astype(stored)
            for t, nodes in opened.items():
                weight = _weight(rule, t, first, len(y))
                rows, present, starts = _at_nodes(arrays[t], nodes, x, weight)
                shares = np.split(rows, starts[1:]) if len(rows) else []
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([t] * len(shares), pa.int32()), "node": pa.array(nodes[present], pa.int64()),
                    "x": pa.array([sent[:, r].tobytes() for r in shares], pa.binary()),
                    "y": pa.array([y[r].tobytes() for r in shares], pa.binary()),
                    "w": pa.array([weight[r].tobytes() for r in shares], pa.binary())})

    def grow(table: pa.Table) -> pa.Table:
        t, node = table.column("tree")[0].as_py(), table.column("node")[0].as_py()
        x = np.concatenate([np.frombuffer(b.as_py(), stored).reshape(p, -1) for b in table.column("x")], axis=1)
        if values is not None:
            x = np.stack([v.take(places) for v, places in zip(values, x)])
        y, w = (np.concatenate([np.frombuffer(b.as_py(), np.uint8) for b in table.column(c)]) for c in ("y", "w"))
        found = _grow(x, y, w, np.array([keys[t, node]], np.uint64), rule)
        return pa.Table.from_pydict({"tree": [t], "node": [node], **{c: [a] for c, a in found.items()}}, _SUBTREE)

    sent = blocks.mapInArrow(send, "tree int, node long, x binary, y binary, w binary")
    return sent.repartition(tasks, "tree", "node").groupBy("tree", "node").applyInArrow(grow, SUBTREE)


class Forest:
    """A fitted forest: the upper nodes of each tree, and subtrees by the upper leaf (tree, node) that they replace.

    ``subtrees`` is an Arrow table where they fit in memory, else a DataFrame.
    """

    def __init__(self, uppers: list[Tree], subtrees: pa.Table | DataFrame, features: list[str], importances: np.ndarray):
        self.uppers, self.subtrees, self.features, self.featureImportances = uppers, subtrees, list(features), importances

    @cached_property
    def _arrays(self) -> list[tuple]:
        """The nodes of every whole tree."""
        table = self.subtrees if isinstance(self.subtrees, pa.Table) else self.subtrees.toArrow()
        parts = [[upper.arrays()] for upper in self.uppers]
        sizes = [len(upper.feature) for upper in self.uppers]
        for row in np.lexsort([table.column("node").to_numpy(), table.column("tree").to_numpy()]):
            t, node = table.column("tree")[row].as_py(), table.column("node")[row].as_py()
            nodes = _nodes(table, row)
            feature, threshold, left, right, value = parts[t][0]
            moved = [np.where(child > 0, child + sizes[t] - 1, -1) for child in nodes[2:4]]
            feature[node], threshold[node], left[node], right[node], value[node] = (
                nodes[0][0], nodes[1][0], moved[0][0], moved[1][0], nodes[4][0])
            parts[t].append(tuple(a[1:] for a in (nodes[0], nodes[1], *moved, nodes[4])))
            sizes[t] += len(nodes[0]) - 1
        return [tuple(np.concatenate(a) for a in zip(*tree)) for tree in parts]

    @property
    def trees(self) -> list[Tree]:
        """All nodes, for forests that fit in memory."""
        return [Tree(*(a.tolist() for a in arrays)) for arrays in self._arrays]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Mean class-1 share of the leaves that rows of ``x`` reach, for forests that fit in memory."""
        return _mean(self._arrays, x)

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Add ``probability`` (class-1 share of leaves) and ``prediction`` (probability > 0.5) to the columns ``keep``."""
        if isinstance(self.subtrees, DataFrame):
            out = self._sent(df, keep)
        else:
            arrays, features = self._arrays, self.features
            schema = StructType([df.schema[c] for c in keep]).add("probability", "double")

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for b in batches:
                    x = np.column_stack([b.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in features])
                    yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), pa.array(_mean(arrays, x))], [*keep, "probability"])

            out = df.select(*keep, *[c for c in features if c not in keep]).mapInArrow(run, schema)
        return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def _sent(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and ``probability``, where every row was sent to the subtrees that it reaches."""
        ensure_checkpoint_dir(df.sparkSession)
        p, names = len(self.features), [f"_x{i}" for i in range(len(self.features))]
        # Checkpointed, so that a row keeps its number.
        rows = df.select(*keep, *[F.col(c).cast("float").alias(n) for c, n in zip(self.features, names)],
                         F.monotonically_increasing_id().alias("_row")).checkpoint()
        uppers, below = [u.arrays() for u in self.uppers], [np.zeros(len(u.feature), bool) for u in self.uppers]
        for t, node in self.subtrees.select("tree", "node").collect():
            below[t][node] = True

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, ids in _gathered(batches, names):
                ended = np.zeros(len(ids))
                for t, upper in enumerate(uppers):
                    leaf = _route(upper, x)
                    ended += np.where(below[t][leaf], 0, upper[4][leaf])
                    going = np.flatnonzero(below[t][leaf])
                    going = going[np.argsort(leaf[going], kind="stable")]
                    nodes, starts = np.unique(leaf[going], return_index=True)
                    shares = np.split(going, starts[1:]) if len(going) else []
                    yield _chunks(t, nodes, [ids[r] for r in shares], [x[:, r] for r in shares])
                yield _chunks(-1, ids[:1], [ids], [ended])

        def finish(key: tuple, sent: pa.Table, model: pa.Table) -> pa.Table:
            if not sent.num_rows:
                return pa.table({"_row": pa.array([], pa.int64()), "share": pa.array([], pa.float64())})
            ids = np.concatenate([np.frombuffer(b.as_py(), np.int64) for b in sent.column("ids")])
            if key[0].as_py() < 0:
                shares = np.concatenate([np.frombuffer(b.as_py()) for b in sent.column("x")])
            else:
                nodes = _nodes(model, 0)
                x = np.concatenate([np.frombuffer(b.as_py(), np.float32).reshape(p, -1) for b in sent.column("x")], axis=1)
                shares = nodes[4][_route(nodes, x)]
            return pa.table({"_row": ids, "share": shares})

        sent = rows.select(*names, "_row").mapInArrow(send, "tree int, node long, ids binary, x binary")
        shares = sent.groupBy("tree", "node").cogroup(self.subtrees.drop("gains").groupBy("tree", "node")).applyInArrow(
            finish, "_row long, share double")
        means = shares.groupBy("_row").agg((F.sum("share") / len(uppers)).alias("probability"))
        return rows.join(means, "_row").select(*keep, "probability")

    def save(self, path: str) -> None:
        """Write upper nodes (as node -1) and subtrees to one table."""
        spark = SparkSession.active()
        upper = pa.Table.from_pydict({
            "tree": list(range(len(self.uppers))), "node": [-1] * len(self.uppers),
            **{c: [getattr(u, c) for u in self.uppers] for c in ("feature", "threshold", "left", "right", "value")},
            "gains": [[]] * len(self.uppers)}, _SUBTREE)
        if isinstance(self.subtrees, pa.Table):
            whole = spark.createDataFrame(pa.concat_tables([upper, self.subtrees.cast(_SUBTREE)]), SUBTREE).coalesce(1)
        else:
            whole = spark.createDataFrame(upper, SUBTREE).coalesce(1).unionByName(self.subtrees)
        whole.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(path: str, features: list[str], importances: list[float]) -> "Forest":
        table = SparkSession.active().read.schema(SUBTREE).parquet(path)
        uppers = table.where("node < 0").orderBy("tree").toArrow()
        subtrees = table.where("node >= 0")
        nodes = subtrees.agg(F.sum(F.size("feature"))).first()[0] or 0
        return Forest([Tree(*(a.tolist() for a in _nodes(uppers, i))) for i in range(uppers.num_rows)],
                      subtrees if nodes > NODES_IN_MEMORY else subtrees.toArrow(), features, np.asarray(importances))


def _nodes(table: pa.Table, row: int) -> tuple:
    """The nodes in a row of subtrees, as ``Tree.arrays`` has them."""
    return tuple(table.column(c)[row].values.to_numpy(zero_copy_only=False).copy() for c in ("feature", "threshold", "left", "right", "value"))


def _mean(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(x.T, np.float32)
    return sum(arrays[4][_route(arrays, columns)] for arrays in trees) / len(trees)


def _gathered(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Measures and row numbers of several batches at once."""
    parts, rows = [], 0
    for batch in batches:
        parts.append((np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names]), batch.column("_row").to_numpy()))
        rows += batch.num_rows
        if rows >= ROWS_PER_BLOCK:
            yield tuple(np.concatenate(a, axis=-1) for a in zip(*parts))
            parts, rows = [], 0
    if rows:
        yield tuple(np.concatenate(a, axis=-1) for a in zip(*parts))


def _chunks(tree: int, nodes: np.ndarray, ids: list[np.ndarray], x: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "tree": pa.array([tree] * len(ids), pa.int32()), "node": pa.array(nodes, pa.int64()),
        "ids": pa.array([a.tobytes() for a in ids], pa.binary()), "x": pa.array([a.tobytes() for a in x], pa.binary())})


def fit(df: DataFrame, features: list[str], label: str, trees: int = 100, seed: int = 42, bootstrap: bool = False,
        drawn: bool = False, measures: int | None = None, local_rows: int = LOCAL_ROWS, in_memory: int = ROWS_IN_MEMORY) -> Forest:
    """Fit a forest on complete rows of ``df`` (numeric ``features``, 0/1 ``label``).

    ``drawn`` thresholds make extremely randomised trees.  Each split tries
    ``measures`` of the features, √p of them by default.
    """
    spark, p = df.sparkSession, len(features)
    cuts = None
    if not drawn:
        edges = df.agg(*[F.percentile_approx(F.col(c).cast("float"), [i / BINS for i in range(1, BINS)], 1000).alias(f"c{i}")
                         for i, c in enumerate(features)]).first()
        cuts = tuple(np.unique(np.asarray(e or [], np.float32)) for e in edges)
    rule = Rule(measures or max(1, math.isqrt(p)), seed, bootstrap, cuts)
    blocks = _blocks(df, features, label, cuts).persist()
    n, n1 = blocks.agg(F.sum("rows"), F.sum("ones")).first()
    n, n1 = n or 0, n1 or 0
    uppers = [_Upper(n1 / max(n, 1), n, _root_key(seed, t), p) for t in range(trees)]
    if not 0 < n1 < n:
        for upper in uppers:
            upper.open.clear()
    while _split_level(blocks, uppers, local_rows, p, rule):
        pass
    nodes = sum(len(u.open) for u in uppers)
    values = _distinct(blocks, p) if drawn and n * trees > in_memory else None
    grown = _subtrees(blocks, uppers, max(1, min(nodes, 2000)), p, rule, values)
    if n * trees > in_memory:
        path = shared_work_dir(spark, "forest")
        grown.write.parquet(path)
        grown = spark.read.schema(SUBTREE).parquet(path)
        found = grown.groupBy("tree").agg(*[F.sum(F.col("gains")[i]).alias(f"g{i}") for i in range(p)]).collect()
        gains = {r["tree"]: np.array(r[1:], float) for r in found}
    else:
        grown = grown.toArrow()
        gains = {}
        for t, g in zip(grown.column("tree").to_pylist(), grown.column("gains").to_pylist()):
            gains[t] = gains.get(t, 0) + np.array(g)
    blocks.unpersist()
    total = np.zeros(p)
    for t, upper in enumerate(uppers):
        own = upper.gains + gains.get(t, 0)
        total += own / own.sum() if own.sum() > 0 else 0
    return Forest([u.tree for u in uppers], grown, features, total / total.sum() if total.sum() > 0 else total)

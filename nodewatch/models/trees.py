"""The five tree-ensemble families compared on every leaderboard.

All fitting is distributed over a DataFrame of assembled feature vectors; no
rows are collected.

* ``random_forest`` (bootstrap samples, √p candidates per split), the single
  ``decision_tree`` and ``extra_trees`` (random thresholds, no bootstrap):
  ``nodewatch.models.forests``, grown to purity.
* ``gradient_boosting`` (first-order split gain, Newton leaf values, depth 3,
  rate 0.1), ``newton_boosting`` (second-order gain and leaves, L2 1, depth 6,
  rate 0.3), ``leafwise_boosting`` (best-first to 31 leaves, 20 rows per leaf,
  rate 0.1) and the squared-error ``boosted_regressor``:
  ``nodewatch.models.boosting`` histogram boosting with 64 quantile bins.
"""

from __future__ import annotations

import json
import math
import os
import time
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.models import boosting, forests
from nodewatch.schema import MODEL_FAMILIES

SEED = 42
ROWS_PER_PARTITION = 50_000


class ForestVectorModel:
    """A forest applied to an MLlib ``features`` vector column."""

    def __init__(self, forest: forests.Forest, p: int):
        self.forest = forest
        self.p = p
        self.featureImportances = DenseVector(forest.featureImportances)

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c != "features"]
        flat = df.withColumn("_a", vector_to_array("features")).select(*keep, *_flat(df, self.p))
        return self.forest.transform(flat, keep)

    def write(self):
        return self

    def overwrite(self):
        return self

    def save(self, path: str) -> None:
        self.forest.save(path)

    @staticmethod
    def load(path: str, importances: list[float]) -> "ForestVectorModel":
        p = len(importances)
        return ForestVectorModel(forests.Forest.load(path, [f"f{i}" for i in range(p)], importances), p)


# How the forests and the single tree differ.
FORESTS = {
    "random_forest": dict(trees=100, bootstrap=True),
    "extra_trees": dict(trees=100, drawn=True),
    "decision_tree": dict(trees=1),
}

# Histogram boosting settings of the three boosting families and the regressor.
BOOSTING = {
    "gradient_boosting": dict(rounds=100, learning_rate=0.1, max_depth=3, second_order_gain=False),
    "newton_boosting": dict(rounds=100, learning_rate=0.3, max_depth=6, l2=1.0, min_child_hessian=1.0),
    "leafwise_boosting": dict(rounds=100, learning_rate=0.1, max_depth=None, max_leaves=31,
                              min_child_rows=20, min_child_hessian=1e-3),
    "boosted_regressor": dict(rounds=100, learning_rate=0.1, max_depth=None, max_leaves=31,
                              min_child_rows=20, min_child_hessian=1e-3, loss="squared"),
}


def _flat(df: DataFrame, p: int) -> list:
    return [F.col("_a")[i].alias(f"f{i}") for i in range(p)]


class BoostedVectorModel:
    """A histogram-boosted model applied to an MLlib ``features`` vector column."""

    def __init__(self, model: boosting.BoostedModel, p: int):
        # Vector inputs are unpacked into positional columns f0, f1, ...
        model.features = [f"f{i}" for i in range(p)]
        self.model = model
        self.p = p
        self.featureImportances = DenseVector(model.featureImportances)

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c != "features"]
        flat = df.withColumn("_a", vector_to_array("features")).select(*keep, *_flat(df, self.p))
        if self.model.state.params.loss == "logistic":
            return self.model.transform(flat, keep, "probability")
        return self.model.transform(flat, keep, "prediction")

    def write(self):
        return self

    def overwrite(self):
        return self

    def save(self, path: str) -> None:
        s = SparkSession.builder.getOrCreate()
        s.createDataFrame(boosting.tree_rows(self.model),
                          "tree int, node int, feature int, bin int, left int, right int, value double") \
            .write.mode("overwrite").parquet(path)

    def meta(self) -> dict:
        st = self.model.state
        return {"base": st.base, "cuts": [list(map(float, c)) for c in self.model.cuts],
                "params": {k: v for k, v in vars(st.params).items()}}

    @staticmethod
    def load(path: str, meta: dict) -> "BoostedVectorModel":
        s = SparkSession.builder.getOrCreate()
        rows = [tuple(r) for r in s.read.parquet(path).collect()]
        cuts = meta["cuts"]
        p = len(cuts)
        model = boosting.from_rows(rows, boosting.BoostParams(**meta["params"]), meta["base"], cuts,
                                   [f"f{i}" for i in range(p)])
        return BoostedVectorModel(model, p)


class BoostingEstimator:
    """Estimator-style wrapper around the histogram booster for ``features`` vectors."""

    def __init__(self, params: boosting.BoostParams, label_col: str = "label"):
        self.params, self.label_col = params, label_col

    def fit(self, df: DataFrame) -> BoostedVectorModel:
        arr = df.select(vector_to_array("features").alias("_a"), F.col(self.label_col).alias("_label"))
        p = arr.select(F.size("_a")).first()[0]
        flat = arr.select(*_flat(arr, p), "_label").withColumn("_w", F.lit(1.0))
        flat = flat.withColumn("_rid", F.xxhash64(*[F.col(f"f{i}") for i in range(p)], "_label"))
        model = boosting.fit_many(flat, [f"f{i}" for i in range(p)], "_label", [(self.params, "_w")], "_rid")[0]
        return BoostedVectorModel(model, p)


class ForestEstimator:
    """Estimator-style wrapper: ``fit`` on ``features`` vectors and a 0/1 ``label``."""

    def __init__(self, family: str, seed: int = SEED, label_col: str = "label"):
        self.family, self.seed, self.label_col = family, seed, label_col

    def fit(self, df: DataFrame) -> ForestVectorModel:
        arr = df.select(vector_to_array("features").alias("_a"), F.col(self.label_col).alias("_label"))
        p = arr.select(F.size("_a")).first()[0]
        names = [f"f{i}" for i in range(p)]
        measures = p if self.family == "decision_tree" else None
        forest = forests.fit(arr.select(*_flat(arr, p), "_label"), names, "_label", seed=self.seed, measures=measures,
                             **FORESTS[self.family])
        return ForestVectorModel(forest, p)


def estimator(family: str, seed: int = SEED, label_col: str = "label"):
    """The estimator of a model family."""
    if family in FORESTS:
        return ForestEstimator(family, seed, label_col)
    if family in BOOSTING:
        return BoostingEstimator(boosting.BoostParams(seed=seed, **BOOSTING[family]), label_col)
    raise ValueError(f"unknown model family {family!r}")


def assemble(df: DataFrame, features: Sequence[str], label: str | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """``features`` vector (and double ``label``) from named numeric columns."""
    va = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    cols = [*keep, "features"]
    out = va.transform(df)
    if label is not None:
        out = out.withColumn("label", F.col(label).cast("double"))
        cols.append("label")
    return out.select(*cols)


def training_frame(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Training rows cached in partitions of at most ``ROWS_PER_PARTITION`` rows.

    Tree learners run several jobs per tree level; near-empty partitions
    only add scheduling cost, while the row bound keeps each task's share of a
    large input small.
    """
    n = rows if rows is not None else df.count()
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    return df.repartition(parts).cache()


def fit(family: str, train: DataFrame, seed: int = SEED) -> tuple[Model, float]:
    """Fit a family; returns the model and elapsed fitting seconds."""
    start = time.perf_counter()
    model = estimator(family, seed).fit(train)
    return model, time.perf_counter() - start


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add ``probability`` (class-1 score) and integer ``prediction`` (probability > 0.5)."""
    out = model.transform(df)
    if "probability" in out.columns and out.schema["probability"].dataType.simpleString() == "double":
        out = out.withColumn("_p1", F.col("probability"))
    elif "probability" in out.columns:
        p1 = vector_to_array("probability")[1]
        out = out.withColumn("_p1", p1)
    else:
        out = out.withColumn("_p1", F.col("prediction"))
    drop = [c for c in ("rawPrediction", "probability", "prediction") if c in out.columns]
    return out.drop(*drop).withColumnRenamed("_p1", "probability").withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def save(model: Model, path: str, features: Sequence[str], extra: dict | None = None) -> None:
    """Save a fitted model with its feature list (and optional scaler) beside it."""
    model.write().overwrite().save(os.path.join(path, "model"))
    meta = {"features": list(features), "class": type(model).__name__, **(extra or {})}
    if isinstance(model, ForestVectorModel):
        meta["importances"] = [float(v) for v in model.featureImportances.toArray()]
    if isinstance(model, BoostedVectorModel):
        meta.update(model.meta())
    s = SparkSession.builder.getOrCreate()
    s.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "meta")
    )


def load(path: str):
    """Load a saved family model and its metadata."""
    from pyspark.ml.classification import (
        DecisionTreeClassificationModel,
        GBTClassificationModel,
        RandomForestClassificationModel,
    )
    from pyspark.ml.regression import GBTRegressionModel

    s = SparkSession.builder.getOrCreate()
    meta = json.loads(s.read.text(os.path.join(path, "meta")).first()[0])
    kinds = {
        "RandomForestClassificationModel": RandomForestClassificationModel,
        "GBTClassificationModel": GBTClassificationModel,
        "DecisionTreeClassificationModel": DecisionTreeClassificationModel,
        "GBTRegressionModel": GBTRegressionModel,
    }
    if meta["class"] == "BoostedVectorModel":
        return BoostedVectorModel.load(os.path.join(path, "model"), meta), meta
    if meta["class"] == "ForestVectorModel":
        return ForestVectorModel.load(os.path.join(path, "model"), meta["importances"]), meta
    return kinds[meta["class"]].load(os.path.join(path, "model")), meta


def split_counts(model: Model, p: int) -> list[int]:
    """Number of splits using each feature over all trees of an ensemble."""
    if isinstance(model, BoostedVectorModel):
        return list(model.model.split_counts)
    counts = [0] * p
    trees = getattr(model, "trees", None) or [model]
    for t in trees:
        for line in t.toDebugString.splitlines():
            s = line.strip()
            if s.startswith("If (feature "):
                k = int(s[len("If (feature "):].split(" ", 1)[0])
                counts[k] += 1
    return counts


FAMILIES = list(MODEL_FAMILIES)

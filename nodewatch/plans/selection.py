"""Feature-selection jobs: tree importances, linear wrappers, the subset
objective of the search selectors and the offline report.

Tree selectors fit one distributed model on complete labelled readings
and read its importances; the linear selectors reduce the rows to moment
matrices in one scan and search subsets on those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.models import boosting, trees
from nodewatch.operators import messages as M
from nodewatch.operators.moments import moment_matrices, pairwise_moments
from nodewatch.operators.sampling import contiguous_folds
from nodewatch.operators.stats import rank_scores
from nodewatch.plans import readings as R
from nodewatch.plans.models import holdout_frames
from nodewatch.schema import LABEL, MEASURES
from nodewatch.selection import linear
from nodewatch.sources.tables import read_table

_SELECTION = "feature string, position int, score double, rank int, selected boolean"


def _score_table(spark: SparkSession, scores: list[float]) -> DataFrame:
    rows = [(m, i + 1, float(s)) for i, (m, s) in enumerate(zip(MEASURES, scores))]
    return rank_scores(spark.createDataFrame(rows, "feature string, position int, score double"))


def _importance_selection(spark: SparkSession, data_dir: str, family: str, threshold: float | None,
                          top_k: int | None = None) -> DataFrame:
    complete = R.complete_readings(spark, data_dir)
    train = trees.training_frame(trees.assemble(complete, MEASURES, LABEL))
    model, _ = trees.fit(family, train)
    imp = model.featureImportances.toArray().tolist()
    table = _score_table(spark, imp)
    selected = F.col("rank") <= top_k if top_k else F.col("score") > threshold
    return table.select("feature", "position", "score", "rank", selected.alias("selected"))


def select_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures whose importance in one fitted decision tree exceeds 0.05."""
    return _importance_selection(spark, data_dir, "decision_tree", 0.05)


def select_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures whose importance in a 100-tree random forest exceeds 0.05."""
    return _importance_selection(spark, data_dir, "random_forest", 0.05)


def select_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures whose importance in 100-stage gradient boosting exceeds 0.05."""
    return _importance_selection(spark, data_dir, "gradient_boosting", 0.05)


def select_forest_topk(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The top k measures by random-forest importance."""
    return _importance_selection(spark, data_dir, "random_forest", None, top_k=k)


def select_split_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures used by at least one split of the second-order boosted model."""
    complete = R.complete_readings(spark, data_dir)
    model, _ = trees.fit("newton_boosting", trees.training_frame(trees.assemble(complete, MEASURES, LABEL)))
    counts = trees.split_counts(model, len(MEASURES))
    table = _score_table(spark, counts)
    return table.select("feature", "position", "score", "rank", (F.col("score") > 0.05).alias("selected"))


def subset_scorer(train: DataFrame, test: DataFrame) -> Callable[[list[list[str]]], list[dict]]:
    """A function from subsets of measures to the mse, accuracy and r2 of a boosted regressor on each.

    The training rows are prepared once; one call fits all its subsets side by
    side and reads the test rows once.  An empty subset has null metrics.
    """
    data = boosting.bin_rows(train.withColumn("_weight", F.lit(1.0)), MEASURES, LABEL, ["_weight"], "reading_id")
    # A few numpy steps per tree and batch: spread over all cores, the rows of a small table take as long as one batch.
    test = test.select(*MEASURES, F.col(LABEL).cast("double").alias("_y")).repartition(
        train.sparkSession.sparkContext.defaultParallelism).cache()

    def scores(subsets: list[list[str]]) -> list[dict]:
        specs = [(boosting.BoostParams(**trees.BOOSTING["boosted_regressor"], measures=tuple(map(MEASURES.index, s))), "_weight")
                 for s in subsets if s]
        models = train.sparkSession.sparkContext.broadcast(boosting.fit_binned(data, specs))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack([batch.column(m).cast(pa.float64()).to_numpy(zero_copy_only=False) for m in MEASURES])
                y = batch.column("_y").to_numpy()
                found = [model.margin(x) for model in models.value]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(found)), pa.int32()), pa.array([((y - f) ** 2).sum() for f in found], pa.float64()),
                     pa.array([float((np.rint(f) == y).sum()) for f in found], pa.float64())], ["model", "squares", "hits"])

        sums = {r["model"]: r for r in test.mapInArrow(run, "model int, squares double, hits double").groupBy("model").agg(
            F.sum("squares").alias("squares"), F.sum("hits").alias("hits")).collect()}
        n, spread = test.agg(F.count("*"), F.count("*") * F.var_pop("_y")).first()
        results, number = [], iter(range(len(specs)))
        for subset in subsets:
            r = sums.get(next(number)) if subset else None
            results.append({"mse": r["squares"] / n if r else None, "accuracy": r["hits"] / n if r else None,
                            "r2": 1 - r["squares"] / spread if r and spread else None})
        return results

    return scores


def evaluate_feature_subset(spark: SparkSession, data_dir: str, subset: list[str] | None = None) -> DataFrame:
    """The search selectors' objective for a subset (default: the first race feature set)."""
    if subset is None:
        row = M.first_race_config(read_table(spark, data_dir, "feature_sets")).first()
        subset = list(row["features"]) if row else []
    usable = [f for f in subset if f in MEASURES]
    train, test = holdout_frames(spark, data_dir)
    m = subset_scorer(train, test)([usable if len(usable) == len(subset) else []])[0]
    return spark.createDataFrame(
        [(subset, m["mse"], m["accuracy"], m["r2"])],
        "features array<string>, mse double, accuracy double, r2 double",
    )


def _fold_moments(spark: SparkSession, data_dir: str, k: int = 5) -> list[linear.Moments]:
    complete = R.complete_readings(spark, data_dir)
    folded = contiguous_folds(complete, "reading_id", k)
    moments, _ = pairwise_moments(folded, [*MEASURES, LABEL], group_col="fold")
    mats = moment_matrices(moments, len(MEASURES) + 1)
    return [linear.from_matrices(mats[str(f)]) for f in range(1, k + 1) if str(f) in mats]


def _total_moments(spark: SparkSession, data_dir: str) -> linear.Moments:
    complete = R.complete_readings(spark, data_dir)
    moments, _ = pairwise_moments(complete, [*MEASURES, LABEL])
    return linear.from_matrices(moment_matrices(moments, len(MEASURES) + 1)[""])


def select_forward(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five measures by forward selection on five contiguous-fold CV R²."""
    folds = _fold_moments(spark, data_dir)
    steps = linear.forward_selection(folds, len(MEASURES), len(MEASURES), k)
    at = {j: (step + 1, s) for step, (j, s) in enumerate(steps)}
    rows = [(m, i + 1, at.get(i, (None, None))[0], at.get(i, (None, None))[1], i in at)
            for i, m in enumerate(MEASURES)]
    return spark.createDataFrame(
        rows, "feature string, position int, added_at int, score_after double, selected boolean"
    )


def select_backward(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five measures by backward elimination on five contiguous-fold CV R²."""
    folds = _fold_moments(spark, data_dir)
    steps = linear.backward_elimination(folds, len(MEASURES), len(MEASURES), k)
    at = {j: (step + 1, s) for step, (j, s) in enumerate(steps)}
    rows = [(m, i + 1, at.get(i, (None, None))[0], at.get(i, (None, None))[1], i not in at)
            for i, m in enumerate(MEASURES)]
    return spark.createDataFrame(
        rows, "feature string, position int, removed_at int, score_after double, selected boolean"
    )


def select_rfe(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five measures by recursive elimination of the smallest |OLS coefficient|."""
    total = _total_moments(spark, data_dir)
    order = linear.recursive_elimination(total, len(MEASURES), len(MEASURES), k)
    at = {j: step + 1 for step, j in enumerate(order)}
    rows = [(m, i + 1, at.get(i), 1 if i not in at else 14 - at[i], i not in at)
            for i, m in enumerate(MEASURES)]
    return spark.createDataFrame(
        rows, "feature string, position int, eliminated_at int, rank int, selected boolean"
    )


def select_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 0.1, l1_ratio: float = 0.5,
                       threshold: float = 0.05) -> DataFrame:
    """Measures whose elastic-net coefficient on standardised measures exceeds 0.05."""
    total = _total_moments(spark, data_dir)
    w = linear.elastic_net(total, len(MEASURES), len(MEASURES), alpha, l1_ratio)
    table = _score_table(spark, [abs(x) for x in w])
    return table.select("feature", "position", "score", "rank", (F.col("score") > threshold).alias("selected"))


# Method names of the offline report and the hand-picked list it ends with.
MANUAL_FEATURES = ["Packet_Drop_Rate", "Energy_Consumption_Rate", "Error_Rate"]


def offline_selector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven computed feature lists and the manual list, one row per method.

    Lists keep measure order, except correlation and top-k lists, which keep
    rank order.
    """
    def names(df: DataFrame, order: str = "position") -> list[str]:
        return [r["feature"] for r in df.where("selected").orderBy(order).collect()]

    corr = names(R.select_correlation(spark, data_dir), "rank")
    report = [
        ("Select K Best", names(R.select_anova(spark, data_dir))),
        ("Select Percentile", names(R.select_chi2_percentile(spark, data_dir))),
        ("Correlation Based", corr),
        ("Pearson Correlation", corr),
        ("Elastic Net", names(select_elastic_net(spark, data_dir))),
        ("Recursive Feature Elimination", names(select_rfe(spark, data_dir))),
        ("Forward Selection", names(select_forward(spark, data_dir))),
        ("Backward Elimination", names(select_backward(spark, data_dir))),
        ("Random Forest", names(select_forest(spark, data_dir))),
        ("Gradient Boosting", names(select_boosting(spark, data_dir))),
        ("XGBoost", names(select_split_count(spark, data_dir))),
        ("Manual", MANUAL_FEATURES),
    ]
    return spark.createDataFrame(
        [(i + 1, m, f) for i, (m, f) in enumerate(report)], "seq int, method string, features array<string>"
    )

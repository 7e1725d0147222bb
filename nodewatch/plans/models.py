"""Model jobs: single-family detectors, leaderboards, the stream training job
and the stream scoring job.

Fits run on complete labelled readings or a training buffer.  Leaderboards return
one row per family built from the metric rows of those fits.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.models import evaluation as E
from nodewatch.models import trees
from nodewatch.operators import messages as M
from nodewatch.operators import prepare, sampling
from nodewatch.plans import messages as MP
from nodewatch.plans import readings as R
from nodewatch.plans.registry import best_of
from nodewatch.schema import LABEL, MEASURES, MODEL_FAMILIES
from nodewatch.session import shared_root, shared_work_dir, written
from nodewatch.sources.registry import ModelRegistry
from nodewatch.sources.tables import read_table

SEED = 42


def holdout_frames(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                   seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of complete labelled readings under the seeded exact split."""
    complete = prepare.project_model_input(R.complete_readings(spark, data_dir))
    split = sampling.holdout_split(complete, "reading_id", test_fraction, seed)
    split = split.cache()
    return split.where(~F.col("is_test")).drop("is_test"), split.where(F.col("is_test")).drop("is_test")


def train_family(spark: SparkSession, data_dir: str, family: str, model_dir: str | None = None,
                 features: list[str] = MEASURES) -> DataFrame:
    """Fit one family on the 80% split and score the held-out readings."""
    train, test = holdout_frames(spark, data_dir)
    model, _ = trees.fit(family, trees.training_frame(trees.assemble(train, features, LABEL)))
    if model_dir:
        trees.save(model, model_dir, features)
    scored = trees.score(model, trees.assemble(test, features, LABEL, keep=["reading_id", LABEL]))
    return scored.select("reading_id", LABEL, "probability", "prediction")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest detector scored on held-out readings."""
    return train_family(spark, data_dir, "random_forest", shared_work_dir(spark, "random_forest"))


def train_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree forest without bootstrap, scored on held-out readings."""
    return train_family(spark, data_dir, "extra_trees", shared_work_dir(spark, "extra_trees"))


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-stage depth-3 gradient boosting, scored on held-out readings."""
    return train_family(spark, data_dir, "gradient_boosting", shared_work_dir(spark, "gradient_boosting"))


def train_newton_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-round depth-6 boosting at rate 0.3, scored on held-out readings."""
    return train_family(spark, data_dir, "newton_boosting", shared_work_dir(spark, "newton_boosting"))


def train_leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-round boosting limited to 31 leaves per tree, scored on held-out readings."""
    return train_family(spark, data_dir, "leafwise_boosting", shared_work_dir(spark, "leafwise_boosting"))


def train_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-error boosted regressor of the 0/1 label, unclipped scores on held-out readings."""
    train, test = holdout_frames(spark, data_dir)
    model, _ = trees.fit("boosted_regressor", trees.training_frame(trees.assemble(train, MEASURES, LABEL)))
    out = model.transform(trees.assemble(test, MEASURES, LABEL, keep=["reading_id", LABEL]))
    return out.select("reading_id", LABEL, F.col("prediction").alias("score"))


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five families on one min-max scaled 80/20 holdout: binary scores, AUC and times."""
    train, test = holdout_frames(spark, data_dir)
    both = train.withColumn("_t", F.lit(False)).unionByName(test.withColumn("_t", F.lit(True)))
    scaled, _ = prepare.minmax_scale(both, both.where(~F.col("_t")))
    models, fit_seconds = E.refit_all(scaled.where(~F.col("_t")), MEASURES, MODEL_FAMILIES, "reading_id", LABEL,
                                      rebalance=False)
    test_v = trees.assemble(scaled.where(F.col("_t")), MEASURES, LABEL).cache()

    def task(family: str):
        def run():
            metrics, pred_s = E.timed(lambda: E.binary_row(trees.score(models[family], test_v)))
            return {"model": family, **metrics, "fit_seconds": fit_seconds[family], "predict_seconds": pred_s}
        return run

    rows = E.run_parallel([task(f) for f in MODEL_FAMILIES])
    return spark.createDataFrame(
        [tuple(r[k] for k in ("model", "accuracy", "precision", "recall", "f1", "roc_auc",
                              "fit_seconds", "predict_seconds")) for r in rows],
        "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
        "fit_seconds double, predict_seconds double",
    )


_LEADERBOARD = ("model string, avg_accuracy double, avg_precision double, avg_recall double, "
                "avg_f1 double, training_time double")


def leaderboard_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(r[k] for k in ("model", "avg_accuracy", "avg_precision", "avg_recall", "avg_f1",
                              "training_time")) for r in rows],
        _LEADERBOARD,
    )


def fold_rows_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["model"], r["fold"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["training_seconds"])
         for r in rows],
        "model string, fold int, accuracy double, precision double, recall double, f1 double, "
        "training_seconds double",
    )


def write_leaderboard(board: DataFrame, out_dir: str) -> None:
    """The leaderboard as headered CSV and as Parquet."""
    board.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "csv"))
    board.write.mode("overwrite").parquet(os.path.join(out_dir, "parquet"))


def write_fold_reports(fold_rows: DataFrame, out_dir: str) -> None:
    """Report k of each family holds folds 1..k, one output per model and report."""
    reports = fold_rows.withColumn(
        "report", F.explode(F.sequence(F.col("fold"), F.lit(5)))
    )
    reports.write.mode("overwrite").partitionBy("model", "report").parquet(out_dir)


def cv_leaderboard_of(data: DataFrame, features: list[str] | None, id_col: str, label: str,
                      out_dir: str | None, refit: bool = True, names: list[str] | None = None) -> tuple[DataFrame, list[dict]]:
    """Cross-validated leaderboard of the five families over ``data`` (with ``fold``).

    Where ``features`` is None, ``data`` has them as a vector, and ``names`` tells what it holds.
    """
    spark = data.sparkSession
    cached = data.cache()
    refits: dict | None = {} if (out_dir and refit) else None
    rows = E.cross_validate(cached, features, MODEL_FAMILIES, id_col, label, refit=refits)
    board_rows = E.average_folds(rows, MODEL_FAMILIES)
    board = leaderboard_frame(spark, board_rows)
    if out_dir:
        write_leaderboard(board, os.path.join(out_dir, "leaderboard"))
        write_fold_reports(fold_rows_frame(spark, rows), os.path.join(out_dir, "fold_reports"))
        for family, model in (refits or {}).items():
            trees.save(model, os.path.join(out_dir, "models", family), features or names or [])
    return board, board_rows


def cv_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five families by five-fold cross-validated weighted metrics on rebalanced readings."""
    complete = R.complete_readings(spark, data_dir)
    folded = sampling.assign_folds(complete, "reading_id", 5, SEED)
    board, _ = cv_leaderboard_of(folded, MEASURES, "reading_id", LABEL, shared_work_dir(spark, "cv_leaderboard"))
    return board


def _vector_buffer(buffer: DataFrame) -> DataFrame:
    """Buffer rows without null labels or features, with an MLlib vector."""
    usable = buffer.where(
        F.col("label").isNotNull() & F.col("features").isNotNull()
        & ~F.exists("features", lambda x: x.isNull())
    )
    return usable.withColumn("features", array_to_vector("features"))


def buffer_layouts(buffer: DataFrame, feature_sets: DataFrame, keys: list[str]) -> dict[tuple, list[str]]:
    """One feature list per buffer: the measures of the latest set attached in it that names any.

    A buffer can span a change of feature set, but a model needs one layout.
    ``keys`` tell buffers apart; there are as many rows as buffers.
    """
    sets = feature_sets.select("config_id", "published_at", F.filter("features", lambda f: f.isin(MEASURES)).alias("_names"))
    latest = buffer.join(sets.where(F.size("_names") > 0), "config_id").groupBy(*keys).agg(
        F.max_by("_names", F.struct("published_at", "config_id")).alias("names"))
    return {tuple(r[k] for k in keys): r["names"] for r in latest.collect()}


def in_layout(buffer: DataFrame, names: list[str]) -> DataFrame:
    """Every buffered record read in one layout from its own ``msg_value``, complete rows only."""
    read = M.object_records(buffer).withColumn("features", M.feature_vector_literal(F.col("_doc"), names))
    return _vector_buffer(read).select("offset_id", "features", F.col("label").cast("double").alias("label"))


def fitted_on_buffer(data: DataFrame, names: list[str], path: str) -> list[dict]:
    """Metrics and fitting time of the five families on the rows that they are fitted on; saves each below ``path``."""
    data = written(data, "buffer")
    if data.isEmpty():
        return []
    models, seconds = E.refit_all(data, None, MODEL_FAMILIES, "offset_id", "label", rebalance=False)
    rows = []
    for family in MODEL_FAMILIES:
        model = models.pop(family)
        trees.save(model, os.path.join(path, family), names)
        rows.append({"model": family, **E.weighted_row(trees.score(model, data)), "training_time": seconds[family]})
    return rows


def topic_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selector topic with a full buffer: five families fitted and scored on the buffer."""
    msgs = read_table(spark, data_dir, "sensor_messages")
    n = MP.buffer_size_for(msgs)
    buffers = written(MP.topic_training_buffers(spark, data_dir, n).join(msgs.select("offset_id", "msg_value"), "offset_id"), "buffers")
    layouts = buffer_layouts(buffers, read_table(spark, data_dir, "feature_sets"), ["topic"])
    full = [r["topic"] for r in buffers.groupBy("topic").count().where(F.col("count") >= n).collect()]
    out_dir = shared_work_dir(spark, "topic_leaderboard")
    # One topic at a time: its fits keep all cores busy, and the driver holds the models of one topic only.
    rows = [{"topic": topic, **row} for topic in sorted(full) if (topic,) in layouts
            for row in fitted_on_buffer(in_layout(buffers.where(F.col("topic") == topic), layouts[topic,]), layouts[topic,],
                                        os.path.join(out_dir, topic))]
    board = spark.createDataFrame(
        [(r["topic"], r["model"], "train", r["accuracy"], r["precision"], r["recall"], r["f1"],
          r["training_time"]) for r in rows],
        "topic string, model string, evaluated_on string, accuracy double, precision double, "
        "recall double, f1 double, training_time double",
    )
    for topic in {r["topic"] for r in rows}:
        write_leaderboard(board.where(F.col("topic") == topic), os.path.join(out_dir, topic, "leaderboard"))
    return board


def _stream_training_dir(spark: SparkSession, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "nodewatch", f"detector-{digest}")


def train_on_buffer(buffer: DataFrame, names: list[str], size: int, root: str, scope: str = "global") -> DataFrame:
    """Train on a full buffer: leaderboard of the five families, with the best one registered for ``scope``.

    ``buffer`` has offset_id, features (of ``names``, in order) and label; with
    fewer than ``size`` rows nothing is trained.  Models, leaderboard and fold
    reports go to a new folder below ``root``, and the registry lies beside them.
    """
    spark = buffer.sparkSession
    buffer = buffer.cache()
    if buffer.count() < size:
        return spark.createDataFrame([], _LEADERBOARD + ", is_best boolean")
    folded = sampling.assign_folds(_vector_buffer(buffer), "offset_id", 5, SEED)
    run_dir = os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")
    board, _ = cv_leaderboard_of(folded, None, "offset_id", "label", run_dir, names=names)
    best = best_of(board, []).select("model").first()["model"]
    ModelRegistry(spark, os.path.join(root, "registry")).register(scope, best, os.path.join(run_dir, "models", best), names)
    return board.withColumn("is_best", F.col("model") == F.lit(best))


def serving_model(spark: SparkSession, root: str, scope: str = "global"):
    """The model that serves ``scope`` by the registry below ``root``, and its features; two Nones where there is none."""
    entry = ModelRegistry(spark, os.path.join(root, "registry")).serving(scope)
    if entry is None:
        return None, None
    model, meta = trees.load(entry["path"])
    return model, meta["features"]


def train_detector_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job over the first N training records: CV leaderboard and best flag.

    Models, leaderboard and the registry are written under the shared checkpoint
    folder, where the scoring job finds them.
    """
    n = MP.buffer_size_for(read_table(spark, data_dir, "sensor_messages"))
    config = MP._race_names(read_table(spark, data_dir, "feature_sets"))
    return train_on_buffer(MP.training_buffer(spark, data_dir, n), config[1] if config else [], n, _stream_training_dir(spark, data_dir))


def promoted_model(spark: SparkSession, data_dir: str):
    """The serving model registered by the training job (training first if none is registered)."""
    root = _stream_training_dir(spark, data_dir)
    model, names = serving_model(spark, root)
    if model is None:
        train_detector_from_stream(spark, data_dir)
        model, names = serving_model(spark, root)
    return model, names


def score_records(records: DataFrame, model, names: list[str]) -> DataFrame:
    """Add an integer prediction to object records; null when any configured feature is null."""
    objs = M.object_records(records)
    vec = M.feature_vector_literal(F.col("_doc"), names)
    staged = objs.withColumn("_vec", vec).withColumn(
        "_complete", ~F.exists("_vec", lambda x: x.isNull())
    )
    ready = staged.withColumn("features", array_to_vector(F.coalesce("_vec", F.array().cast("array<double>"))))
    complete = trees.score(model, ready.where(F.col("_complete"))).select("offset_id", "prediction")
    scored = staged.join(complete, "offset_id", "left")
    pred_json = F.coalesce(F.col("prediction").cast("string"), F.lit("null"))
    fields = M.as_map(F.col("msg_value"))
    value = F.to_json(
        F.map_concat(
            F.map_filter(fields, lambda k, v: k != F.lit("prediction")),
            F.create_map(F.lit("prediction"), F.parse_json(pred_json)),
        )
    )
    return scored.select("offset_id", F.col("prediction").cast("int").alias("prediction"), value.alias("value"))


def score_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job: prediction-topic records with the promoted model's prediction added."""
    model, names = promoted_model(spark, data_dir)
    records = read_table(spark, data_dir, "sensor_messages").where(F.col("topic").rlike(MP.PRED_PATTERN))
    if model is None:
        return spark.createDataFrame([], "offset_id bigint, prediction int, value string")
    return score_records(records, model, names)


def train_selected_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-wise boosting on the five most label-correlated measures over a 70/30 holdout."""
    chosen = [
        r["feature"]
        for r in R.select_correlation(spark, data_dir).where("selected").orderBy("rank").collect()
    ]
    train, test = holdout_frames(spark, data_dir, 0.3)
    params = dict(trees.BOOSTING["leafwise_boosting"], learning_rate=0.05, colsample=0.9, subsample=0.8,
                  bag_every=5)
    est = trees.BoostingEstimator(trees.boosting.BoostParams(seed=SEED, **params))
    train_v = trees.training_frame(trees.assemble(train, chosen, LABEL))
    model = est.fit(train_v)
    trees.save(model, shared_work_dir(spark, "selected_holdout"), chosen)
    metrics = E.binary_row(trees.score(model, trees.assemble(test, chosen, LABEL)))
    return spark.createDataFrame(
        [(chosen, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"])],
        "features array<string>, accuracy double, precision double, recall double, f1 double",
    )

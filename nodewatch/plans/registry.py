"""Training-run bookkeeping: fold scores, leaderboards, best model and serving versions.

Training runs log one row per (model family, fold); a row may be logged twice
and the later log wins.  From those rows the jobs derive the per-run
leaderboard, the reports written after each fold, each run's best family and
the serving version of every scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodewatch.operators.messages import attach_as_of
from nodewatch.operators.metrics import weighted_metrics
from nodewatch.operators.ordinals import with_ordinal
from nodewatch.plans.sqlkit import weighted_metrics_sql
from nodewatch.schema import LABEL
from nodewatch.sources.tables import read_table

METRICS = ["accuracy", "precision", "recall", "f1"]


def kept_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """One row per (run_id, model, fold): the latest log, ties by larger score_id.

    ``max_by`` keeps the choice inside a partial aggregation, so duplicate
    logs are resolved map-side before the shuffle.
    """
    cols = ["score_id", "scope", *METRICS, "training_seconds", "finished_at"]
    latest = fold_scores.groupBy("run_id", "model", "fold").agg(
        F.max_by(F.struct(*cols), F.struct("finished_at", "score_id")).alias("_k")
    )
    return latest.select("run_id", "model", "fold", *[F.col(f"_k.{c}").alias(c) for c in cols])


def average_fold_scores_of(fold_scores: DataFrame) -> DataFrame:
    kept = kept_fold_scores(fold_scores)
    return kept.groupBy("run_id", "model").agg(
        F.first("scope").alias("scope"),
        F.count(F.lit(1)).cast("int").alias("folds"),
        *[F.avg(m).alias(f"avg_{m}") for m in METRICS],
        F.sum("training_seconds").alias("training_time"),
    )


def average_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leaderboard row per training run and model: unweighted means over kept folds."""
    return average_fold_scores_of(read_table(spark, data_dir, "fold_scores"))


def cumulative_fold_reports_of(fold_scores: DataFrame) -> DataFrame:
    kept = kept_fold_scores(fold_scores)
    # The fold numbers of one (run, model) are at most the fold count, so the set is small.
    folds = F.collect_set("fold").over(Window.partitionBy("run_id", "model"))
    with_reports = kept.withColumn(
        "_reports", F.filter(folds, lambda k: k >= F.col("fold")).cast("array<int>")
    )
    return with_reports.select(
        "run_id", "model", F.explode("_reports").alias("report"), "fold", *METRICS
    )


def cumulative_fold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report k of each run and model lists the kept metrics of folds 1..k."""
    return cumulative_fold_reports_of(read_table(spark, data_dir, "fold_scores"))


def write_fold_reports(reports: DataFrame, out_dir: str) -> None:
    """Each report as its own output under ``model=<m>/report=<k>``."""
    reports.write.mode("overwrite").partitionBy("model", "report").parquet(out_dir)


def _best_order() -> list:
    return [
        F.col("avg_accuracy").desc_nulls_last(),
        F.col("avg_precision").desc_nulls_last(),
        F.col("avg_recall").desc_nulls_last(),
        F.col("avg_f1").desc_nulls_last(),
        F.col("training_time").asc_nulls_last(),
        F.col("model").asc_nulls_last(),
    ]


def best_of(leaderboard: DataFrame, keys: list[str]) -> DataFrame:
    """First row per key by averaged metrics, then training time, then model name."""
    w = Window.partitionBy(*keys).orderBy(*_best_order())
    return leaderboard.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's best family by averaged metrics, then training time."""
    averages = average_fold_scores(spark, data_dir)
    return best_of(averages, ["run_id"]).select(
        "run_id", "scope", "model", *[f"avg_{m}" for m in METRICS], "training_time"
    )


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving versions per scope: runs ranked by their last finish; the newest is current."""
    fold_scores = read_table(spark, data_dir, "fold_scores")
    best = best_of(average_fold_scores_of(fold_scores), ["run_id"]).select("run_id", "scope", "model")
    last = fold_scores.groupBy("run_id").agg(F.max("finished_at").alias("_last"))
    runs = best.join(last, "run_id").withColumn("_last_us", F.unix_micros("_last").cast("double"))
    versioned = with_ordinal(runs, ["_last_us", "run_id"], ["scope"], name="_version")
    per_scope = versioned.groupBy("scope").agg(F.max("_version").alias("_newest"))
    return versioned.join(per_scope, "scope").select(
        "scope",
        F.col("_version").cast("int").alias("version"),
        "run_id",
        "model",
        (F.col("_version") == F.col("_newest")).alias("current"),
    )


def serving_version_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live quality of every served version of the global model beside the accuracy it was promoted on.

    A version serves from its run's last finish until the next version's.
    Predictions from before the first version form version 0; rows without label
    or prediction are left out.
    """
    fold_scores = read_table(spark, data_dir, "fold_scores")
    finished = fold_scores.groupBy("run_id").agg(F.max("finished_at").alias("serving_from"))
    accuracy = best_model_per_run(spark, data_dir).select("run_id", F.col("avg_accuracy").alias("validated_accuracy"))
    versions = promote_best_model(spark, data_dir).where("scope = 'global'").join(finished, "run_id").join(accuracy, "run_id")
    scored = read_table(spark, data_dir, "predictions").where(F.col(LABEL).isNotNull() & F.col("prediction").isNotNull())
    served = attach_as_of(scored.select(F.lit("global").alias("scope"), "scored_at", LABEL, "prediction"), versions,
                          "scope", "scored_at", "serving_from", ["version"], "version")
    quality = weighted_metrics(served.withColumn("version", F.coalesce("version", F.lit(0))), ["version"], LABEL, "prediction")
    return versions.join(quality, "version", "full").select(
        "version", "run_id", "model", "serving_from", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "accuracy", "precision", "recall",
        "f1_score", "validated_accuracy", (F.col("accuracy") - F.col("validated_accuracy")).alias("gap"))


_KEPT = """(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, model, fold ORDER BY finished_at DESC, score_id DESC) AS _rk
  FROM fold_scores) k WHERE _rk = 1)"""

_AVERAGES = f"""(SELECT run_id, model, first(scope) AS scope, count(*)::INT AS folds,
       avg(accuracy) AS avg_accuracy, avg(precision) AS avg_precision, avg(recall) AS avg_recall,
       avg(f1) AS avg_f1, sum(training_seconds) AS training_time
FROM {_KEPT} k GROUP BY run_id, model)"""

AVERAGE_FOLD_SCORES_SQL = f"SELECT * FROM {_AVERAGES} a"

CUMULATIVE_FOLD_REPORTS_SQL = f"""
SELECT r.run_id, r.model, r.fold::INT AS report, f.fold, f.accuracy, f.precision, f.recall, f.f1
FROM {_KEPT} r JOIN {_KEPT} f ON f.run_id = r.run_id AND f.model = r.model AND f.fold <= r.fold
"""

_BEST = f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY avg_accuracy DESC NULLS LAST,
         avg_precision DESC NULLS LAST, avg_recall DESC NULLS LAST, avg_f1 DESC NULLS LAST,
         training_time ASC NULLS LAST, model ASC) AS _b
  FROM {_AVERAGES} a) b WHERE _b = 1)"""

BEST_MODEL_PER_RUN_SQL = f"""
SELECT run_id, scope, model, avg_accuracy, avg_precision, avg_recall, avg_f1, training_time FROM {_BEST} b
"""

PROMOTE_BEST_MODEL_SQL = f"""
WITH runs AS (
  SELECT b.run_id, b.scope, b.model, l.last_at
  FROM {_BEST} b JOIN (SELECT run_id, max(finished_at) AS last_at FROM fold_scores GROUP BY run_id) l USING (run_id)
),
v AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY last_at, run_id) AS version,
             count(*) OVER (PARTITION BY scope) AS newest FROM runs)
SELECT scope, version::INT AS version, run_id, model, version = newest AS current FROM v
"""

_SERVED = f"""(SELECT v.*, l.serving_from, lead(l.serving_from) OVER (ORDER BY l.serving_from, v.version) AS until, b.avg_accuracy
  FROM ({PROMOTE_BEST_MODEL_SQL}) v JOIN {_BEST} b USING (run_id)
  JOIN (SELECT run_id, max(finished_at) AS serving_from FROM fold_scores GROUP BY run_id) l USING (run_id) WHERE v.scope = 'global')"""

SERVING_VERSION_QUALITY_SQL = f"""
WITH served AS {_SERVED},
counts AS (SELECT coalesce(s.version, 0) AS version, p.Is_Malicious AS _y, p.prediction AS _p, count(*) AS _cnt
  FROM predictions p LEFT JOIN served s ON p.scored_at >= s.serving_from AND (s.until IS NULL OR p.scored_at < s.until)
  WHERE p.Is_Malicious IS NOT NULL AND p.prediction IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.version, m.version)::INT AS version, s.run_id, s.model, s.serving_from, coalesce(m.rows, 0)::BIGINT AS rows,
       m.accuracy, m.precision, m.recall, m.f1_score, s.avg_accuracy AS validated_accuracy, m.accuracy - s.avg_accuracy AS gap
FROM served s FULL JOIN {weighted_metrics_sql('counts', ['version'])} m ON s.version = m.version
"""

"""Detection-quality metrics computed from confusion counts.

Rows are first reduced to ``(group, label, prediction, count)`` with a
map-side partial aggregation, so a scoring table of any size shrinks to a few
rows per group before the metric arithmetic runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (the convention of the weighted scores)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """``(group..., label, prediction, cnt)`` for rows with both values present."""
    return (
        df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(*group_cols, F.col(label).alias("_y"), F.col(prediction).alias("_p"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def weighted_metrics_from_counts(
    counts: DataFrame, group_cols: Sequence[str], f1_name: str = "f1_score",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Support-weighted accuracy, precision, recall and F1 per group.

    ``counts`` has ``group..., _y, _p, _cnt``.  Per label class c with support
    s_c: precision_c = TP/(TP+FP), recall_c = TP/(TP+FN), F1_c their harmonic
    mean, each 0 when its denominator is 0; the group's scores weight them by
    s_c / rows over the classes present among labels.

    Each count row contributes to its label class (support, hits) and to its
    predicted class (predicted total), so one explode and two small
    aggregations replace any join.  ``extra_aggs`` are evaluated over the
    contributions of each group (e.g. bounds carried in the counts).
    """
    g = list(group_cols)
    contrib = F.explode(
        F.array(
            F.struct(F.col("_y").alias("_c"), F.col("_cnt").alias("_s"),
                     F.when(F.col("_y") == F.col("_p"), F.col("_cnt")).otherwise(F.lit(0)).alias("_tp"),
                     F.lit(0).cast("bigint").alias("_pc")),
            F.struct(F.col("_p").alias("_c"), F.lit(0).cast("bigint").alias("_s"),
                     F.lit(0).cast("bigint").alias("_tp"), F.col("_cnt").alias("_pc")),
        )
    ).alias("_k")
    extra_cols = [c for c in counts.columns if c not in (*g, "_y", "_p", "_cnt")]
    parts = counts.select(*g, *extra_cols, contrib).select(
        *g, *extra_cols, F.col("_k._c").alias("_c"), F.col("_k._s").alias("_s"),
        F.col("_k._tp").alias("_tp"), F.col("_k._pc").alias("_pc"),
    )
    per_class = parts.groupBy(*g, "_c").agg(
        F.sum("_s").alias("_s"), F.sum("_tp").alias("_tp"), F.sum("_pc").alias("_pc"),
        *extra_aggs,
    ).where(F.col("_s") > 0)
    per_class = (
        per_class.withColumn("_prec", _safe_div(F.col("_tp"), F.col("_pc")))
        .withColumn("_rec", _safe_div(F.col("_tp"), F.col("_s")))
        .withColumn(
            "_f1",
            _safe_div(2 * F.col("_prec") * F.col("_rec"), F.col("_prec") + F.col("_rec")),
        )
    )
    rows = F.sum("_s")
    extra_names = [c for c in per_class.columns if c not in (*g, "_c", "_s", "_tp", "_pc", "_prec", "_rec", "_f1")]
    return per_class.groupBy(*g).agg(
        rows.alias("rows"),
        (F.sum("_tp") / rows).alias("accuracy"),
        (F.sum(F.col("_s") * F.col("_prec")) / rows).alias("precision"),
        (F.sum(F.col("_s") * F.col("_rec")) / rows).alias("recall"),
        (F.sum(F.col("_s") * F.col("_f1")) / rows).alias(f1_name),
        *[F.min(c).alias(c) if c.startswith("_min") else F.max(c).alias(c) for c in extra_names],
    )


def weighted_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    prediction: str,
    f1_name: str = "f1_score",
) -> DataFrame:
    """Support-weighted metrics of ``prediction`` against ``label`` per group."""
    return weighted_metrics_from_counts(
        confusion_counts(df, group_cols, label, prediction), group_cols, f1_name
    )


def binary_metrics(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Confusion counts and class-1 scores, with AUC of hard predictions.

    AUC of a hard 0/1 prediction is (TPR + TNR) / 2; it is null when the
    labels hold only one class.
    """
    y, p = F.col(label), F.col(prediction)
    usable = df.where(y.isNotNull() & p.isNotNull())
    counts = usable.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return counts.select(
        *group_cols,
        "tp",
        "fp",
        "fn",
        "tn",
        _safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_div(2 * precision * recall, precision + recall).alias("f1"),
        F.when(
            ((tp + fn) > 0) & ((tn + fp) > 0),
            (recall + tn.cast("double") / (tn + fp)) / 2,
        ).alias("roc_auc"),
    )


def regression_metrics(df: DataFrame, label: str, score: str) -> DataFrame:
    """MSE, rounded-score accuracy (half to even) and R² in one aggregation."""
    y, s = F.col(label).cast("double"), F.col(score)
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.pow(y - s, 2)).alias("mse"),
        F.avg((F.bround(s, 0) == y).cast("double")).alias("accuracy"),
        F.sum(F.pow(y - s, 2)).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    return agg.select(
        "mse",
        "accuracy",
        F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("_n"))).alias("r2"),
    )

"""Tumbling windows over a count of records rather than over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodewatch.operators.metrics import weighted_metrics_from_counts
from nodewatch.operators.ordinals import with_ordinal


def count_window_metrics(
    df: DataFrame,
    id_col: str,
    size: int,
    label: str,
    prediction: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Weighted metrics per tumbling window of ``size`` usable rows in ``id_col`` order.

    Window w (1-based) of each ``partition_by`` key holds its rows
    size·(w−1)+1 .. size·w; an unfinished last window emits nothing.
    ``id_col`` must be unique.  Returns ``partition_by..., window,
    first_<id>, last_<id>, rows, accuracy, precision, recall, f1_score``.
    """
    keys = list(partition_by)
    usable = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).select(
        *keys, id_col, label, prediction
    )
    numbered = with_ordinal(usable, [id_col], keys, name="_pos")
    windowed = numbered.withColumn(
        "window", (F.floor((F.col("_pos") - 1) / F.lit(size)) + 1).cast("bigint")
    )
    counts = windowed.groupBy(
        *keys, "window", F.col(label).alias("_y"), F.col(prediction).alias("_p")
    ).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min(id_col).alias("_first"),
        F.max(id_col).alias("_last"),
    )
    metrics = weighted_metrics_from_counts(
        counts, [*keys, "window"],
        extra_aggs=[F.min("_first").alias("_min_first"), F.max("_last").alias("_max_last")],
    ).withColumnRenamed("_min_first", f"first_{id_col}").withColumnRenamed("_max_last", f"last_{id_col}")
    return (
        metrics.where(F.col("rows") == size)
        .select(
            *keys,
            "window",
            f"first_{id_col}",
            f"last_{id_col}",
            "rows",
            "accuracy",
            "precision",
            "recall",
            "f1_score",
        )
    )

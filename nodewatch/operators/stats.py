"""Column statistics over readings: correlations and univariate feature scores.

Each statistic is one wide aggregation (a single pass over the rows with
partial aggregation per task); the result is a handful of numbers per
measure, turned into a long table with ``inline`` so ranking happens on 17
rows, never on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodewatch.operators.moments import pair_correlation, pairwise_moments
from nodewatch.schema import LABEL, MEASURES


def correlation_matrix(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """All-pairs Pearson r over pairwise-complete rows, as p² long rows.

    One scan builds the pairwise moment matrices (see ``moments``); the
    correlation is symmetric by construction.
    """
    moments, _ = pairwise_moments(df, measures)
    names = F.array(*[F.lit(m) for m in measures])
    corr = pair_correlation(moments)
    return corr.select(
        F.element_at(names, F.col("i") + 1).alias("feature_a"),
        F.element_at(names, F.col("j") + 1).alias("feature_b"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "r",
    )


def _label_correlation(df: DataFrame, measures: Sequence[str], label: str) -> DataFrame:
    """``position, n, r`` of each measure with the label, pairwise complete."""
    cols = [*measures, label]
    moments, _ = pairwise_moments(df, cols)
    p = len(measures)
    corr = pair_correlation(moments).where((F.col("j") == p) & (F.col("i") < p))
    return corr.select((F.col("i") + 1).alias("position"), "n", "r")


def _with_names(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    names = F.array(*[F.lit(m) for m in measures])
    return df.withColumn("feature", F.element_at(names, F.col("position")))


def _long_scores(wide: DataFrame, measures: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn ``<field>_<i>`` columns of a one-row frame into one row per measure."""
    entries = [
        F.struct(
            F.lit(m).alias("feature"),
            F.lit(i + 1).alias("position"),
            *[F.col(f"{src}_{i}").alias(dst) for dst, src in fields.items()],
        )
        for i, m in enumerate(measures)
    ]
    return wide.select(F.inline(F.array(*entries)))


def rank_scores(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Add ``rank``: 1-based by score descending, ties by position, nulls last.

    The frame holds one row per measure, so the unpartitioned window is over
    a fixed, tiny table.
    """
    w = Window.orderBy(F.col(score_col).desc_nulls_last(), F.col("position").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def target_correlation(df: DataFrame, measures: Sequence[str] = MEASURES, label: str = LABEL) -> DataFrame:
    """Signed Pearson r of each measure with the label, with n and |r|, ranked by |r|."""
    long = _with_names(_label_correlation(df, measures, label), measures)
    long = long.withColumn("abs_r", F.abs("r"))
    return rank_scores(long, "abs_r").select("feature", "position", "n", "r", "abs_r", "rank")


def correlation_scores(df: DataFrame, measures: Sequence[str] = MEASURES, label: str = LABEL) -> DataFrame:
    """|r| with the label per measure (null for a constant measure)."""
    long = _with_names(_label_correlation(df, measures, label), measures)
    return long.select("feature", "position", F.abs("r").alias("score"))


def anova_scores(df: DataFrame, measures: Sequence[str] = MEASURES, label: str = LABEL) -> DataFrame:
    """One-way ANOVA F per measure: (SSB/(c−1)) / (SSW/(n−c)); null when SSW = 0 or c < 2.

    Per class the pass keeps count, mean and population variance (Spark's
    stable moments), then the class rows — one per label value — combine.
    """
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_nc"),
        *[F.avg(m).alias(f"mean_{i}") for i, m in enumerate(measures)],
        *[F.var_pop(m).alias(f"var_{i}") for i, m in enumerate(measures)],
    )
    n = F.sum("_nc")
    c = F.count(F.lit(1))
    aggs = [n.alias("_n"), c.alias("_c")]
    for i in range(len(measures)):
        aggs += [
            F.sum(F.col("_nc") * F.col(f"mean_{i}")).alias(f"sx_{i}"),
            F.sum(F.col("_nc") * F.col(f"mean_{i}") * F.col(f"mean_{i}")).alias(f"sm2_{i}"),
            F.sum(F.col("_nc") * F.col(f"var_{i}")).alias(f"ssw_{i}"),
        ]
    tot = per_class.agg(*aggs)
    cols = []
    for i in range(len(measures)):
        ssb = F.col(f"sm2_{i}") - F.col(f"sx_{i}") * F.col(f"sx_{i}") / F.col("_n")
        ssw = F.col(f"ssw_{i}")
        f = F.when((F.col("_c") >= 2) & (ssw > 0), (ssb / (F.col("_c") - 1)) / (ssw / (F.col("_n") - F.col("_c"))))
        cols.append(f.alias(f"s_{i}"))
    return _long_scores(tot.select(*cols), measures, {"score": "s"})


def chi2_scores(df: DataFrame, measures: Sequence[str] = MEASURES, label: str = LABEL,
                epsilon: float = 0.000001) -> DataFrame:
    """Chi-square of class sums after shifting by the global minimum.

    O_c is the class sum of shifted values and E_c = (n_c/n) · total; the
    shift is applied algebraically (sum − n_c·m + n_c·ε) on per-class sums.
    """
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_nc"),
        *[F.sum(m).alias(f"sum_{i}") for i, m in enumerate(measures)],
        *[F.min(m).alias(f"min_{i}") for i, m in enumerate(measures)],
    )
    mins = [F.col(f"min_{i}") for i in range(len(measures))]
    gmin = F.min(F.least(*mins) if len(mins) > 1 else mins[0]).over(Window.partitionBy())
    shifted = per_class.select(
        "_nc",
        *[
            (F.col(f"sum_{i}") - F.col("_nc") * gmin + F.col("_nc") * F.lit(epsilon)).alias(f"o_{i}")
            for i in range(len(measures))
        ],
    )
    totals = shifted.select(
        "*",
        F.sum("_nc").over(Window.partitionBy()).alias("_n"),
        *[F.sum(f"o_{i}").over(Window.partitionBy()).alias(f"t_{i}") for i in range(len(measures))],
    )
    terms = []
    for i in range(len(measures)):
        e = F.col("_nc") / F.col("_n") * F.col(f"t_{i}")
        terms.append(F.sum(F.when(e != 0, F.pow(F.col(f"o_{i}") - e, 2) / e)).alias(f"s_{i}"))
    return _long_scores(totals.agg(*terms), measures, {"score": "s"})


def selection_table(scores: DataFrame, selected: Column) -> DataFrame:
    """``feature, position, score, rank, selected`` from a per-measure score table."""
    ranked = rank_scores(scores)
    return ranked.select(
        "feature", "position", F.col("score").cast("double").alias("score"), "rank",
        selected.alias("selected"),
    )

"""Projection, validation and scaling of the labelled readings export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodewatch.schema import LABEL, MEASURES


def distinct_readings(readings: DataFrame, key: str = "reading_id") -> DataFrame:
    """Each reading once: repeated export lines are identical, so any copy stands for all."""
    return readings.dropDuplicates([key])


def complete_labelled(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Distinct readings with a label and every measure present: the model input.

    Copies of a reading are equal, so they are judged before one is kept; a job
    that reads few columns then shuffles only these.
    """
    cond = F.col(LABEL).isNotNull()
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return distinct_readings(readings.where(cond))


def validate_readings(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per reading_id with its copy count and the first failing check.

    Checks, in order: 'missing_label', 'bad_label' (not 0 or 1),
    'missing_measure'.  Spikes, odd timestamps and missing addresses stay valid.
    """
    any_missing = F.lit(False)
    for m in measures:
        any_missing = any_missing | F.col(m).isNull()
    per_id = readings.groupBy("reading_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.first(LABEL, ignorenulls=False).alias("_label"),
        F.max(any_missing.cast("int")).alias("_missing"),
    )
    reason = (
        F.when(F.col("_label").isNull(), F.lit("missing_label"))
        .when(~F.col("_label").isin(0, 1), F.lit("bad_label"))
        .when(F.col("_missing") == 1, F.lit("missing_measure"))
    )
    return per_id.select(
        "reading_id", reason.isNull().alias("valid"), reason.alias("reason"), "copies"
    )


def project_model_input(readings: DataFrame, keep: Sequence[str] = ("reading_id",)) -> DataFrame:
    """Drop identifier columns: keep ``keep``, the 17 measures and the label."""
    return readings.select(*keep, *MEASURES, LABEL)


def _first_row(df: DataFrame):
    row = df.first()
    return row.asDict() if row is not None else {}


def standardize(
    df: DataFrame, fit_on: DataFrame | None = None, measures: Sequence[str] = MEASURES
) -> tuple[DataFrame, dict[str, tuple[float | None, float | None]]]:
    """(x − mean) / population sd with statistics of ``fit_on`` (default ``df``).

    A constant measure becomes 0 and null stays null.  The statistics are one
    aggregate row (two numbers per measure) read back to build literals.
    """
    src = fit_on if fit_on is not None else df
    stats = _first_row(
        src.agg(
            *[F.avg(m).alias(f"{m}__mean") for m in measures],
            *[F.stddev_pop(m).alias(f"{m}__sd") for m in measures],
        )
    )
    params = {m: (stats.get(f"{m}__mean"), stats.get(f"{m}__sd")) for m in measures}
    return standardized(df, params), params


def standardized(df: DataFrame, params: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """``df`` scaled by the (mean, sd) per measure that ``standardize`` returned for other rows."""
    cols: list[Column] = []
    for c in df.columns:
        if c in params:
            mean, sd = params[c]
            if mean is None:
                cols.append(F.col(c).cast("double").alias(c))
            elif not sd:
                cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def minmax_scale(
    df: DataFrame, fit_on: DataFrame, measures: Sequence[str] = MEASURES
) -> tuple[DataFrame, dict[str, tuple[float | None, float | None]]]:
    """(x − min) / (max − min) with bounds of ``fit_on``; unclipped, 0 when max = min."""
    stats = _first_row(
        fit_on.agg(
            *[F.min(m).alias(f"{m}__min") for m in measures],
            *[F.max(m).alias(f"{m}__max") for m in measures],
        )
    )
    params = {m: (stats.get(f"{m}__min"), stats.get(f"{m}__max")) for m in measures}
    cols: list[Column] = []
    for c in df.columns:
        if c in params:
            lo, hi = params[c]
            if lo is None:
                cols.append(F.lit(None).cast("double").alias(c))
            elif hi == lo:
                cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                cols.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols), params


SHIFT_EPSILON = 0.000001


def global_minimum(df: DataFrame, measures: Sequence[str] = MEASURES) -> float | None:
    """Smallest non-null value over all measure columns together."""
    mins = [F.min(m) for m in measures]
    return df.agg((F.least(*mins) if len(mins) > 1 else mins[0]).alias("m")).first()["m"]


def shift_non_negative(
    df: DataFrame, measures: Sequence[str] = MEASURES, minimum: float | None = None
) -> DataFrame:
    """x − m + 1e-6 with m the global minimum, so every value is positive."""
    m = global_minimum(df, measures) if minimum is None else minimum
    cols = [
        ((F.col(c) - F.lit(m) + F.lit(SHIFT_EPSILON)).alias(c) if c in measures and m is not None else F.col(c))
        for c in df.columns
    ]
    return df.select(*cols)

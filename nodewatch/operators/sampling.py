"""Exact-size, seeded sampling and splitting that ignore partitioning.

Every random choice orders rows by a seeded hash of their id (ties by the id)
and numbers them with the bucketed ordinal, so sizes are exact, the same seed
gives the same rows on any cluster, and no class or key is ever funnelled
through one task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodewatch.functions.random import seeded_uniform
from nodewatch.operators.ordinals import with_ordinal


def exact_ceil(n: int, fraction: float) -> int:
    """ceil(n · fraction) in decimal arithmetic (0.3 · 10 is 3, not 4)."""
    return int(math.ceil(Decimal(str(fraction)) * n))


def shuffled_ordinal(
    df: DataFrame, id_col: str, seed: int, partition_by: tuple[str, ...] = (), name: str = "_rank"
) -> DataFrame:
    """1-based position in a seeded pseudo-random order, per ``partition_by`` key."""
    keyed = df.withColumn("_u", seeded_uniform(seed, id_col))
    return with_ordinal(keyed, ["_u", id_col], partition_by, name=name).drop("_u")


def holdout_split(df: DataFrame, id_col: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``is_test``: true on exactly ceil(n · f) pseudo-randomly chosen rows."""
    n = df.count()
    n_test = exact_ceil(n, test_fraction)
    ranked = shuffled_ordinal(df, id_col, seed)
    return ranked.withColumn("is_test", F.col("_rank") <= F.lit(n_test)).drop("_rank")


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` 1..k; with n = qk + r, folds 1..r hold q + 1 rows."""
    ranked = shuffled_ordinal(df, id_col, seed)
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_rank")


def contiguous_folds(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """Add ``fold`` 1..k as contiguous blocks in ``order_col`` order; the first n mod k are one larger."""
    n = df.count()
    q, r = divmod(n, k)
    numbered = with_ordinal(df, [order_col], name="_pos")
    big = (q + 1) * r
    fold = F.when(
        F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / F.lit(q + 1)) + 1
    ).otherwise(F.floor((F.col("_pos") - 1 - big) / F.lit(max(q, 1))) + 1 + r)
    return numbered.withColumn("fold", fold.cast("int")).drop("_pos")


def class_sizes(df: DataFrame, label: str) -> list[tuple[object, int]]:
    """(label, rows) per class, sorted by label; small by construction (one row per class)."""
    rows = df.groupBy(label).count().collect()
    return sorted(((r[label], int(r["count"])) for r in rows), key=lambda t: (t[0] is None, t[0]))


def stratified_quotas(sizes: list[tuple[object, int]], n: int) -> dict[object, int]:
    """Largest-remainder quotas: floor(n·N_c/N), leftovers to the largest remainders, ties to the smaller label."""
    total = sum(s for _, s in sizes)
    if total == 0:
        return {}
    if n >= total:
        return {c: s for c, s in sizes}
    base = {c: (n * s) // total for c, s in sizes}
    rem = {c: (n * s) % total for c, s in sizes}
    left = n - sum(base.values())
    order = sorted(sizes, key=lambda t: (-rem[t[0]], t[0]))
    for c, _ in order[:left]:
        base[c] += 1
    return base


def stratified_sample(df: DataFrame, id_col: str, label: str, n: int, seed: int) -> DataFrame:
    """Exact-size sample keeping class proportions; rows drawn without replacement."""
    quotas = stratified_quotas(class_sizes(df, label), n)
    if not quotas:
        return df.limit(0)
    spark = df.sparkSession
    quota_df = spark.createDataFrame(
        [(c, q) for c, q in quotas.items()], f"{label} {df.schema[label].dataType.simpleString()}, _quota long"
    )
    ranked = shuffled_ordinal(df, id_col, seed, (label,))
    return (
        ranked.join(F.broadcast(quota_df), label, "inner")
        .where(F.col("_rank") <= F.col("_quota"))
        .drop("_rank", "_quota")
    )


def rebalance_midpoint(df: DataFrame, id_col: str, label: str, seed: int) -> DataFrame:
    """Bring every class to t = (largest + smallest) div 2 rows.

    Larger classes keep t rows drawn without replacement; smaller ones are
    redrawn wholly with replacement (draw j of class c picks the row whose
    shuffled rank is floor(u(c, j) · n_c) + 1); equal ones stay.  Output has
    the input columns plus ``copy``, numbering repeats of one row 1, 2, ...
    """
    sizes = class_sizes(df, label)
    if not sizes:
        return df.withColumn("copy", F.lit(1))
    t = (max(s for _, s in sizes) + min(s for _, s in sizes)) // 2
    ranked = shuffled_ordinal(df, id_col, seed, (label,))
    keep_classes = [c for c, s in sizes if s >= t]
    grow = [(c, s) for c, s in sizes if s < t]
    kept = ranked.where(F.col(label).isin(keep_classes) & (F.col("_rank") <= t)).drop("_rank")
    kept = kept.withColumn("copy", F.lit(1))
    if not grow:
        return kept
    spark = df.sparkSession
    ltype = df.schema[label].dataType.simpleString()
    draws = None
    for c, s in grow:
        d = spark.range(1, t + 1).select(
            F.lit(c).cast(ltype).alias(label),
            F.col("id").alias("_draw"),
            (F.floor(seeded_uniform(seed, F.lit(c), F.col("id"), F.lit("draw")) * s) + 1)
            .cast("bigint").alias("_rank"),
        )
        draws = d if draws is None else draws.unionByName(d)
    picked = ranked.where(F.col(label).isin([c for c, _ in grow])).join(
        draws, [label, "_rank"], "inner"
    )
    per_row = Window.partitionBy(label, id_col).orderBy("_draw")
    grown = picked.withColumn("copy", F.row_number().over(per_row).cast("int")).drop(
        "_rank", "_draw"
    )
    return kept.unionByName(grown)

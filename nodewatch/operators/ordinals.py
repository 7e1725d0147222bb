"""Dense row ordinals without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and partitioning by a low-cardinality key (a 0/1 label, a hot topic) leaves a
few tasks with most rows.  Instead the leading order column is cut into
buckets at approximate quantiles, rows are numbered inside each
``(key, bucket)`` and each bucket's offset is the running count of earlier
buckets of the same key.  Only the bucket boundaries (a few thousand numbers
at most) and the per-bucket counts are small; no row passes through the
driver.  Bucketing is a pure function of the row, so recomputation after a
lost executor reproduces the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_ord_bucket"
_LEAD = "_ord_lead"


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition, so numbering spreads over the cluster."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 4 * parts)


def _sort_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "ordinal",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` within ``partition_by``.

    ``order_by`` must make the order unique (ties are broken arbitrarily
    otherwise).  Its first column must be numeric; it drives the bucketing.
    """
    nb = buckets if buckets is not None else default_buckets(df)
    lead = order_by[0]
    with_lead = df.withColumn(_LEAD, F.col(lead).cast("double"))
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        cuts = with_lead.approxQuantile(_LEAD, probs, 1.0 / (10.0 * nb))
        inner = sorted({c for c in cuts if c == c})
    else:
        inner = []
    if inner:
        splits = [float("-inf"), *inner, float("inf")]
        bucketed = Bucketizer(
            splits=splits, inputCol=_LEAD, outputCol=_BUCKET, handleInvalid="keep"
        ).transform(with_lead)
    else:
        bucketed = with_lead.withColumn(_BUCKET, F.lit(0.0))

    keys = list(partition_by)
    counts = bucketed.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, _BUCKET, F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_off")
    )
    cond = [bucketed[k].eqNullSafe(offsets[k]) for k in keys] + [
        bucketed[_BUCKET] == offsets[_BUCKET]
    ]
    joined = bucketed.join(offsets, cond, "inner").select(
        bucketed["*"], offsets["_ord_off"]
    )
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*_sort_cols(order_by))
    return joined.withColumn(
        name, (F.row_number().over(within) + F.col("_ord_off")).cast("bigint")
    ).drop(_BUCKET, _LEAD, "_ord_off")

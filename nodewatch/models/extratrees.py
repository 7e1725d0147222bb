"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006) on Spark.

Every split of every tree draws √p candidate measures among those not
constant in the node, one threshold per candidate uniformly between the
node's minimum and maximum, and keeps the candidate with the largest Gini
decrease.  No bootstrap: each tree sees all training rows.  Trees grow until
nodes are pure or every measure is constant in them.

The forest does not depend on partitioning, nor on ``local_rows``, the size from
which a node's subtree is grown in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nodewatch.models import forests


def fit(df: DataFrame, features: list[str], label: str, trees: int = 100, seed: int = 42,
        local_rows: int = forests.LOCAL_ROWS, max_features: int | None = None) -> forests.Forest:
    """Fit the forest on complete rows of ``df`` (numeric ``features``, 0/1 ``label``)."""
    return forests.fit(df, features, label, trees, seed, drawn=True, measures=max_features, local_rows=local_rows)

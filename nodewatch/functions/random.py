"""Seeded, partition-independent pseudo-random draws.

Every draw is a pure function of a seed and some row columns, so a rerun, a
different partitioning or a recomputed task after an executor loss gives the
same value.  The construction (md5 of the colon-joined text, first 13 hex
digits over 2^52) is reproducible in other SQL engines, which lets tests check
seeded sampling exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Uniform double in [0, 1) from ``md5('<seed>:<c1>:<c2>...')``."""
    parts = [F.lit(str(seed))] + [
        (F.col(c) if isinstance(c, str) else c).cast("string") for c in cols
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(_SCALE)


def seeded_uniform_sql(seed: int, *exprs: str) -> str:
    """The same draw as DuckDB SQL text, for oracle queries."""
    inner = ", ".join([str(seed), *exprs])
    return f"(('0x' || substr(md5(concat_ws(':', {inner})), 1, 13))::BIGINT / 4503599627370496.0)"

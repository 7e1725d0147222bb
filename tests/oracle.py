"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def one(x):
        if isinstance(x, float):
            return round(x, 4)
        if isinstance(x, tuple):
            return tuple(one(y) for y in x)
        return x
    return repr(tuple((x is None, one(x)) for x in row))


def _canon_json(text):
    """JSON text as a canonical string: keys sorted, every number as a float."""
    if text is None:
        return None

    def fix(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [fix(x) for x in v]
        return {k: fix(x) for k, x in v.items()}

    return json.dumps(fix(json.loads(text)), sort_keys=True)


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-6, columns=None, json_cols=()):
    """Rows equal as bags, floats within a relative tolerance, JSON columns as parsed values."""
    cols = columns or spark_df.columns
    jidx = {i for i, c in enumerate(cols) if c in set(json_cols)}

    def norm_row(row):
        return tuple(_canon_json(v) if i in jidx else _norm(v) for i, v in enumerate(row))

    got = [norm_row([r[c] for c in cols]) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    dcols = rel.columns
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [norm_row(list(r)) for r in rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not _close(g, w, tol)]
    assert not bad, bad[:5]

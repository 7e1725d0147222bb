"""Builders for reference SQL text that several query modules share.

The SQL here states results for an embedded SQL engine over the same tables;
tests run it beside the Spark plans and compare the rows.
"""

from __future__ import annotations


def weighted_metrics_sql(counts: str, groups: list[str], f1_name: str = "f1_score") -> str:
    """Weighted accuracy/precision/recall/F1 per group over a ``counts(g.., _y, _p, _cnt)`` relation."""
    gsel = "".join(f"{k}, " for k in groups)
    csel = "".join(f"c.{k}, " for k in groups)

    def on(alias: str) -> str:
        return " AND ".join([f"c.{k} = {alias}.{k}" for k in groups] + [f"{alias}._c = c._c"])

    group_by = ("GROUP BY " + ", ".join(groups)) if groups else ""
    return f"""(
      SELECT {gsel}sum(_s) AS rows,
             sum(_tp) / sum(_s) AS accuracy,
             sum(_s * _prec) / sum(_s) AS precision,
             sum(_s * _rec) / sum(_s) AS recall,
             sum(_s * _f1) / sum(_s) AS {f1_name}
      FROM (
        SELECT *, CASE WHEN _prec + _rec = 0 THEN 0.0 ELSE 2 * _prec * _rec / (_prec + _rec) END AS _f1
        FROM (
          SELECT {csel}c._s, coalesce(t._tp, 0) AS _tp,
                 CASE WHEN coalesce(p._pc, 0) = 0 THEN 0.0 ELSE coalesce(t._tp, 0) / p._pc END AS _prec,
                 CASE WHEN c._s = 0 THEN 0.0 ELSE coalesce(t._tp, 0) / c._s END AS _rec
          FROM (SELECT {gsel}_y AS _c, sum(_cnt) AS _s FROM {counts} GROUP BY ALL) c
          LEFT JOIN (SELECT {gsel}_p AS _c, sum(_cnt) AS _pc FROM {counts} GROUP BY ALL) p ON {on('p')}
          LEFT JOIN (SELECT {gsel}_y AS _c, sum(_cnt) AS _tp FROM {counts} WHERE _y = _p GROUP BY ALL) t
            ON {on('t')}
        ) per0
      ) per
      {group_by}
    )"""

"""Row comparison helpers for tests."""

from __future__ import annotations

import math


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def bag(rows, digits: int = 9):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()

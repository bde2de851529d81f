"""Comparison helpers: canonical rows for order-free equality checks."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import pandas as pd


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, (pd.Timestamp,)):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item(), places)
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, places) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def canon_rows(rows, columns, places=9):
    """Multiset of normalised tuples over `columns`."""
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in rows)


def spark_rows(df, columns, places=9):
    return canon_rows([r.asDict(recursive=False) for r in df.collect()], columns, places)


def duck_rows(con, sql, columns, places=9):
    rel = con.sql(sql)
    names = rel.columns
    return canon_rows([dict(zip(names, t)) for t in rel.fetchall()], columns, places)


def diff(a: Counter, b: Counter, n=5):
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only in first: {only_a}\nonly in second: {only_b}"

"""Order-insensitive comparison of a Spark result with a pandas result.

Used to check queries against their reference SQL: values are normalized
(doubles rounded, lists made tuples, dates and timestamps made text) and the
two results are compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd

DECIMALS = 6


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        r = round(float(v), DECIMALS)
        return 0.0 if r == 0 else r
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime | pd.Timestamp):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    """Normalized row multiset of ``pdf`` restricted to ``columns``."""
    out: Counter = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df, columns: list[str]) -> Counter:
    """Normalized row multiset of a Spark DataFrame."""
    out: Counter = Counter()
    for r in df.select(*columns).collect():
        out[tuple(_norm(r[c]) for c in columns)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    """A short description of how two row multisets differ ('' if equal)."""
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"rows {sum(a.values())} vs {sum(b.values())}; only left: {only_a}; only right: {only_b}"

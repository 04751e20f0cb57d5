"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def close(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_by(df, *key):
    """Collect a DataFrame into a dict keyed by the given columns."""
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key)
        out[k if len(k) > 1 else k[0]] = r.asDict()
    return out

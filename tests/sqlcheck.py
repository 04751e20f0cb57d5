"""Compare a Spark job with its DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["quotes", "price_files", "price_lines", "holdings", "candidates", "searches"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else "") for v in row)


def _close(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal as bags)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duck_rows(data_dir, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return [f"SQL lacks columns {missing}"]
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in drows]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        bad = [c for c, a, b in zip(cols, g, w) if not _close(a, b)]
        if bad:
            problems.append(f"{bad}: spark={g} sql={w}")
            if len(problems) > 5:
                break
    return problems

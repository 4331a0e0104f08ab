"""Running reference SQL on DuckDB and comparing results with Spark's."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    """Make values from Spark and DuckDB comparable."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return normalize(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str) -> None:
    """The Spark result equals the reference SQL's as a multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(normalize(v) for v in r) for r in s_rows)
    d = Counter(tuple(normalize(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{sum(s.values())} vs {sum(d.values())} rows; only spark: {only_s}; only sql: {only_d}"

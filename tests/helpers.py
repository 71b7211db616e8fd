"""Comparison helpers: multiset equality of query results across engines."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_pandas(df: pd.DataFrame, columns) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None))


def rows_of_spark(df, columns) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*columns).collect())


def duck_tables(root: str, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con


def rows_of_duck(con, sql: str, columns) -> tuple[list, Counter]:
    """DuckDB rows as native Python values (dates stay dates), reordered to ``columns``."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return names, Counter(tuple(_norm(row[i]) for i in idx) for row in cur.fetchall())

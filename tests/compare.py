"""Compare a Spark DataFrame with a DuckDB reference query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

VIEWS = ["observations", "language_catalog", "feed_lines", "search_pages", "dashboard_posts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty string when equal, else a short description of the first differences."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark {sum(a.values())} rows, reference {sum(b.values())}; "
            f"only in spark: {list(only_a.elements())[:show]}; only in reference: {list(only_b.elements())[:show]}")

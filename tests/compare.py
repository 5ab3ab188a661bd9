"""Run a job on Spark and its reference SQL in DuckDB on the same tables; compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["page_visits", "trade_fills", "device_readings", "text_lines", "roster_lines",
          "basket_entries", "format_rules", "banner_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def compare(spark, fn, sql: str, sf_dir: str, con=None) -> tuple[bool, str]:
    """True when the multisets of rows agree (columns matched by name)."""
    os.environ["TZ"] = "UTC"
    df = fn(spark, sf_dir)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    con = con or duck(sf_dir)
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"the SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, SQL {sum(want.values())} rows; "
                   f"only in spark {extra}; only in SQL {lack}")

"""Compare a Spark DataFrame with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["flights", "weather", "stations", "airport_codes", "holidays", "model_outputs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, bool | np.bool_):
        return int(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int):
        return v
    if v is pd.NA:
        return None
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    return Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 6):
    """Same columns in the same order and the same multiset of rows (doubles rounded)."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )

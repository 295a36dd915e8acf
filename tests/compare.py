"""Helpers to compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "sensor_readings", "sensor_messages", "site_hourly_traffic", "site_monthly_users", "store_monthly_revenue",
    "supply_daily", "energy_monthly", "house_sales", "site_visits", "ratings",
]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return v
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return v.item()
    except ImportError:
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6, abs_: float = 1e-9):
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    a = sorted(rows_of(actual, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in keys))
    e = sorted(rows_of(expected, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in keys))
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for name, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (name, ra, re_)
            else:
                xs = x.date() if hasattr(x, "date") and not hasattr(y, "hour") and hasattr(x, "hour") else x
                ys = y.date() if hasattr(y, "date") and not hasattr(x, "hour") and hasattr(y, "hour") else y
                assert xs == ys, (name, ra, re_)

"""Row-set comparison with a float tolerance, and DuckDB views over a data folder."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return [(0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, str(v))
            for v in row]


def rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=_key)


def same(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime) and isinstance(b, dt.date):
        return a.date() == b
    if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime) and isinstance(a, dt.date):
        return b.date() == a
    return a == b


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, tol=1e-6):
    assert list(left.columns) == list(right.columns)
    a, b = rows(left), rows(right)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(same(x, y, tol) for x, y in zip(ra, rb)), f"{ra} != {rb}"

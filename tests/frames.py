"""Comparing Spark results with DuckDB statements and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("payments", "payments_csv", "model_scores")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Equal columns and rows (as multisets unless ``ordered``), floats close."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(a) == len(e), (len(a), len(e))
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for col, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (i, col, va, ve, ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (i, col, va, ve, ra, re_)
            else:
                assert va == ve, (i, col, va, ve, ra, re_)

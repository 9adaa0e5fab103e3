"""Comparison helpers: Spark results against DuckDB statements of the same rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from coursepulse.schemas import ALL_TABLES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same_rows(spark_df, sql: str, base: str, rel_tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duck(base).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = rows_of(got, got.columns)
    w = rows_of(want, want.columns)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)

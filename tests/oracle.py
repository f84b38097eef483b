"""Running the jobs' SQL statements in DuckDB over the same Parquet tables and comparing with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["transactions", "labelled_customers", "test_scores", "score_requests", "column_dictionary"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str] | None = None, ordered: bool = False):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got), rows_of(want)
    if not ordered:
        key_idx = [list(got.columns).index(k) for k in keys] if keys else []
        key_idx += [i for i in range(len(got.columns)) if i not in key_idx]

        def sort_key(r):
            return tuple((x is None, "" if x is None else str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in key_idx))

        g, w = sorted(g, key=sort_key), sorted(w, key=sort_key)
    for rg, rw in zip(g, w):
        for name, a, b in zip(got.columns, rg, rw):
            assert _close(a, b), (name, a, b, rg, rw)

"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "locations", "api_responses", "staging_lines", "model_forecasts",
          "daily_variables")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else \
                pd.to_datetime(s)
        elif s.dtype == object:
            non_null = s.dropna()
            if len(non_null) and all(hasattr(v, "year") and not isinstance(v, str)
                                     for v in non_null.head(20)):
                out[c] = pd.to_datetime(s)
        if pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype(object)
    return out


def _sort_frame(df: pd.DataFrame) -> pd.DataFrame:
    keys = []
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys.append(s.round(6).fillna(-1e300))
        elif pd.api.types.is_datetime64_any_dtype(s):
            keys.append(s.fillna(pd.Timestamp.min).astype("int64"))
        elif pd.api.types.is_numeric_dtype(s):
            keys.append(s.astype("float64").fillna(-1e300))
        else:
            keys.append(s.map(lambda v: "\x00NULL" if v is None or v is pd.NA or
                              (isinstance(v, float) and np.isnan(v)) else str(v)))
    order = pd.DataFrame({i: k.values for i, k in enumerate(keys)})
    idx = order.sort_values(list(order.columns), kind="mergesort").index
    return df.iloc[idx].reset_index(drop=True)


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _normalize(got), _normalize(want)
    if not ordered:
        g, w = _sort_frame(g), _sort_frame(w)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype("float64").to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype("float64").to_numpy()
            same = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            assert same.all(), f"column {c}: {a[~same][:5]} != {b[~same][:5]}"
        else:
            an = [_plain(v) for v in a.tolist()]
            bn = [_plain(v) for v in b.tolist()]
            diff = [(x, y) for x, y in zip(an, bn) if not (x == y or (x is None and y is None))]
            assert not diff, f"column {c}: {diff[:5]}"


def compare(spark_df, con, sql: str, ordered: bool = False, **kw) -> int:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert_frames_match(got, want, ordered=ordered, **kw)
    return len(got)

"""Result comparison helpers: Spark output against DuckDB or pandas references."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["instruments", "trade_ticks", "trade_files", "load_ledger", "feed_messages",
          "live_bars", "event_dates", "forecast_requests", "stored_bars"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(hasattr(v, "year") and not isinstance(v, str)
                                                    for v in s.dropna()[:5]):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rtol: float = 1e-7, atol: float = 1e-9) -> None:
    actual, expected = _norm(actual), _norm(expected)
    assert list(actual.columns) == list(expected.columns) or set(actual.columns) == set(expected.columns), \
        (list(actual.columns), list(expected.columns))
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) \
                and not pd.api.types.is_bool_dtype(x):
            xv = x.astype("float64").to_numpy()
            yv = y.astype("float64").to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            if not close.all():
                i = int(np.argmin(close))
                raise AssertionError(f"column {c} row {i}: {xv[i]!r} != {yv[i]!r}\n{a.iloc[i]}")
        else:
            xs = [_plain(v) for v in x.tolist()]
            ys = [_plain(v) for v in y.tolist()]
            for i, (p, q) in enumerate(zip(xs, ys)):
                if p != q:
                    raise AssertionError(f"column {c} row {i}: {p!r} != {q!r}")


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, tuple):
        return list(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v

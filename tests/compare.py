"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "ticks", "daily_quotes", "universe_pages", "screen_metrics", "score_history", "feed_lines",
    "quote_feed", "investor_accounts", "investor_orders", "investor_trades", "market_volatility",
)


def data_dir(name: str) -> str:
    """A data folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    """Nested lists of numbers as tuples, with None for every kind of missing number."""
    if value is None or value is np.ma.masked or value is pd.NA:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_plain, value))
    return None if math.isnan(value) else float(value)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.CategoricalDtype):
            s = s.astype(object)
            out[c] = s
        if s.dtype == object and any(isinstance(v, (list, tuple, np.ndarray)) for v in s.dropna()):
            out[c] = s.map(_plain)
            continue
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                 rtol: float = 1e-9, atol: float = 1e-12) -> list[str]:
    """Differences between two results as messages (empty when equal as multisets of rows)."""
    got, want = _norm(got), _norm(want[list(got.columns)] if set(got.columns) <= set(want.columns) else want)
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    order = keys or list(got.columns)
    g = got.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    w = want.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    n = min(len(g), len(w))
    for c in got.columns:
        a, b = g[c].iloc[:n], w[c].iloc[:n]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rtol, atol=atol) | both_nan
            bad = int((~close).sum())
        else:
            av = a.astype(object).where(a.notna(), None).tolist()
            bv = b.astype(object).where(b.notna(), None).tolist()
            bad = sum(1 for x, y in zip(av, bv) if not (x == y or (x is None and y is None)
                                                       or (isinstance(x, float) and isinstance(y, float)
                                                           and math.isnan(x) and math.isnan(y))))
        if bad:
            i = next(i for i in range(n) if not _same(g[c].iloc[i], w[c].iloc[i], rtol, atol))
            problems.append(f"{c}: {bad} values differ, first at row {i}: {g.iloc[i].to_dict()} vs {w.iloc[i].to_dict()}")
    return problems


def _same(x, y, rtol, atol) -> bool:
    if pd.isna(x) and pd.isna(y):
        return True
    if isinstance(x, float) or isinstance(y, float):
        try:
            return bool(np.isclose(float(x), float(y), rtol=rtol, atol=atol))
        except (TypeError, ValueError):
            return False
    return x == y

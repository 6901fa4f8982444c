"""Indicators against independent NumPy and pandas code."""

import math

import numpy as np
import pandas as pd

from compare import data_dir, frames_equal
from tidemark.plans import quotes_jobs


def _clean(folder):
    dq = pd.read_parquet(f"{data_dir(folder)}/daily_quotes.parquet")
    dq["symbol"] = dq["symbol"].astype(str)
    dq["ts"] = dq["ts"].dt.tz_convert("UTC").dt.tz_localize(None)

    def pick(s):
        v = s.dropna().unique()
        return float(v[0]) if len(v) == 1 and not np.isnan(v[0]) and v[0] > 0 else np.nan

    return dq.groupby(["symbol", "ts"])["quote"].agg(pick).reset_index().sort_values(["symbol", "ts"])


def hurst_one(x):
    """The simplified rescaled-range exponent of one window, written as plain loops."""
    n = len(x)
    sizes, k = [], 0
    while math.floor(10 ** (1 + k / 4)) < n - 1:
        sizes.append(math.floor(10 ** (1 + k / 4)))
        k += 1
    sizes.append(n)
    xs, ys = [], []
    for size in sizes:
        vals = []
        for start in range(0, n - size + 1, size):
            c = x[start:start + size]
            r = max(c) / min(c) - 1
            ratios = [c[j] / c[j - 1] - 1 for j in range(1, size)]
            s = float(np.std(ratios, ddof=1)) if len(ratios) > 1 else 0.0
            if r != 0 and s != 0:
                vals.append(r / s)
        if vals:
            xs.append(math.log10(size))
            ys.append(math.log10(sum(vals) / len(vals)))
    if len(xs) < 2:
        return None
    return float(np.polyfit(xs, ys, 1)[0])


def test_rolling_hurst_matches_loops(spark):
    folder = "sf0.001"
    c = _clean(folder)
    rows = []
    for sym, g in c.groupby("symbol"):
        q = g["quote"].to_numpy()
        for i, ts in enumerate(g["ts"]):
            h = None
            if i >= 101:
                w = q[i - 101:i - 1]
                if not np.isnan(w).any():
                    h = hurst_one(list(np.log(w)))
            rows.append((sym, ts, h))
    want = pd.DataFrame(rows, columns=["symbol", "ts", "hurst"])
    got = quotes_jobs.rolling_hurst_job(spark, data_dir(folder)).toPandas()
    assert want["hurst"].notna().sum() > 100
    assert frames_equal(got, want, rtol=1e-9, atol=1e-9) == []
    board = quotes_jobs.hurst_regime_board_job(spark, data_dir(folder)).toPandas()
    h = board["hurst"]
    expected = np.where(h > 0.7, 1, np.where(h < 0.3, -1, 0))
    assert (board["state"].to_numpy() == expected).all()


def _ema(c, p):
    out = [None] * len(c)
    if len(c) < p:
        return out
    e = sum(c[:p]) / p
    out[p - 1] = e
    a = 2 / (p + 1)
    for i in range(p, len(c)):
        e = a * c[i] + (1 - a) * e
        out[i] = e
    return out


def test_recursive_indicators(spark):
    folder = "odd"
    c = _clean(folder).dropna(subset=["quote"])
    rows = []
    for sym, g in c.groupby("symbol"):
        q = list(g["quote"])
        e12, e26 = _ema(q, 12), _ema(q, 26)
        macd = [None if a is None or b is None else a - b for a, b in zip(e12, e26)]
        sig = [None] * len(q)
        if len(q) > 25:
            sig[25:] = _ema(macd[25:], 9)
        rsi = [None] * len(q)
        if len(q) > 14:
            d = [q[i] - q[i - 1] for i in range(1, len(q))]
            g_, l_ = sum(max(x, 0) for x in d[:14]) / 14, sum(max(-x, 0) for x in d[:14]) / 14
            for i in range(14, len(q)):
                if i > 14:
                    g_ = (13 * g_ + max(d[i - 1], 0)) / 14
                    l_ = (13 * l_ + max(-d[i - 1], 0)) / 14
                rsi[i] = (50.0 if g_ == 0 else 100.0) if l_ == 0 else 100 - 100 / (1 + g_ / l_)
        for i, ts in enumerate(g["ts"]):
            hist = None if macd[i] is None or sig[i] is None else macd[i] - sig[i]
            rows.append((sym, ts, e12[i], e26[i], macd[i], sig[i], hist, rsi[i]))
    want = pd.DataFrame(rows, columns=["symbol", "ts", "ema12", "ema26", "macd", "signal", "hist", "rsi14"])
    got = quotes_jobs.recursive_indicators_job(spark, data_dir(folder)).toPandas()
    assert frames_equal(got, want, rtol=1e-9, atol=1e-9) == []

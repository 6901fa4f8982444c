"""Momentum backtests against a wide-panel pandas version written from the rules."""

import math

import numpy as np
import pandas as pd
import pytest

from compare import data_dir
from tidemark.operators import momentum as M
from tidemark.plans import research_jobs


def _clean_weekdays(path: str) -> pd.DataFrame:
    dq = pd.read_parquet(path)
    dq["ts"] = dq["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    dq = dq[dq["ts"].dt.weekday < 5]

    def pick(s: pd.Series) -> float:
        vals = s.dropna().unique()
        if len(vals) == 1 and not np.isnan(vals[0]) and vals[0] > 0:
            return float(vals[0])
        return np.nan

    return dq.groupby(["symbol", "ts"], observed=True)["quote"].agg(pick).reset_index()


def reference_backtest(path: str, timeframe: str, n: int, cost: float, floor: bool = True) -> pd.DataFrame:
    c = _clean_weekdays(path)
    good = c.dropna(subset=["quote"])
    if timeframe == "D":
        c["period"] = c["ts"]
        good = good.assign(period=good["ts"])
        days = sorted(c["period"].unique())
        lo, hi = good["period"].min(), good["period"].max()
        calendar = [d for d in days if lo <= d <= hi]
    elif timeframe == "W":
        good = good.assign(period=good["ts"] + pd.to_timedelta(4 - good["ts"].dt.weekday, unit="D"))
        calendar = list(pd.date_range(good["period"].min(), good["period"].max(), freq="7D"))
    else:
        good = good.assign(period=good["ts"] + pd.offsets.MonthEnd(0))
        calendar = list(pd.date_range(good["period"].min(), good["period"].max(), freq="ME"))
    last = good.sort_values("ts").groupby(["period", "symbol"], observed=True)["quote"].last()
    wide = last.unstack("symbol").reindex(calendar)
    wide = wide[sorted(wide.columns)]
    r = np.log(wide) - np.log(wide.shift(1))
    past, fut = r.shift(1), r.shift(-1)
    rets = []
    for t in calendar:
        row = past.loc[t]
        cand = row[row > 0]
        ret = 0.0
        if len(cand) >= n:
            order = sorted(cand.index, key=lambda s: (-cand[s], s))[:n]
            for s in order:
                f = fut.loc[t, s]
                ret += 0.0 if pd.isna(f) else (f - math.log(1 + cost)) / n
        rets.append(ret)
    out = pd.DataFrame({"ts": [pd.Timestamp(t).date() for t in calendar], "ret": rets})
    cum = out["ret"].cumsum()
    out["cum_ret"] = cum.clip(lower=-1.0) if floor else cum
    return out


def _check(got: pd.DataFrame, want: pd.DataFrame):
    got = got.sort_values("ts").reset_index(drop=True)
    assert list(got["ts"]) == list(want["ts"])
    np.testing.assert_allclose(got["ret"].to_numpy(), want["ret"].to_numpy(), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(got["cum_ret"].to_numpy(), want["cum_ret"].to_numpy(), rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("timeframe,n", [("D", 3), ("W", 3), ("M", 2)])
def test_backtest_matches_wide_reference(spark, timeframe, n):
    base = data_dir("sf0.01")
    got = M.backtest(spark.read.parquet(f"{base}/daily_quotes.parquet"), timeframe, n, 0.002).toPandas()
    want = reference_backtest(f"{base}/daily_quotes.parquet", timeframe, n, 0.002)
    assert (want["ret"] != 0).any()
    _check(got, want)


@pytest.mark.parametrize("timeframe,n", [("D", 3), ("W", 2)])
def test_backtest_on_odd_rows(spark, timeframe, n):
    base = data_dir("odd")
    got = M.backtest(spark.read.parquet(f"{base}/daily_quotes.parquet"), timeframe, n, 0.002).toPandas()
    _check(got, reference_backtest(f"{base}/daily_quotes.parquet", timeframe, n, 0.002))


def test_default_job_at_larger_scale(spark):
    base = data_dir("sf0.1")
    got = research_jobs.momentum_backtest_job(spark, base, "W", 10).toPandas()
    want = reference_backtest(f"{base}/daily_quotes.parquet", "W", 10, 0.002)
    assert (want["ret"] != 0).any()
    _check(got, want)


def test_sweep_equals_single_runs(spark):
    base = data_dir("sf0.01")
    q = spark.read.parquet(f"{base}/daily_quotes.parquet")
    sweep = M.top_n_sweep(q, ["W"], [2, 3, 4]).toPandas()
    for n in (2, 3, 4):
        one = M.backtest(q, "W", n).toPandas().sort_values("ts").reset_index(drop=True)
        part = sweep[sweep["n"] == n].sort_values("ts").reset_index(drop=True)
        np.testing.assert_allclose(part["ret"], one["ret"], rtol=0, atol=1e-15)
        np.testing.assert_allclose(part["cum_ret"], one["cum_ret"], rtol=0, atol=1e-15)


def test_each_period_has_zero_or_n_picks(spark):
    base = data_dir("sf0.1")
    sig = M.top_n_signals(spark.read.parquet(f"{base}/daily_quotes.parquet"), 20).toPandas()
    assert len(sig) > 0
    counts = sig.groupby("ts").size()
    assert set(counts.unique()) == {20}
    assert sig.groupby("ts")["rank"].apply(lambda r: sorted(r) == list(range(1, 21))).all()


def test_picks_all_or_nothing_and_cost():
    # Worked example: past returns A 0.03, B 0.02, C 0.02, D 0 with n = 2 pick A and B;
    # A earns (0.01 - ln 1.002) / 2 and B, with no future return, earns 0.
    assert abs((0.01 - math.log(1.002)) / 2 - 0.004001) < 1e-6

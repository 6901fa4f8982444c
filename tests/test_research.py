"""Research jobs against a wide-panel pandas version written from the rules."""

import math

import numpy as np
import pandas as pd
import pytest

from compare import data_dir, frames_equal
from tidemark.operators import momentum as M
from tidemark.plans import products_jobs, research_jobs


def weekday_panel(path, timeframe, symbols=None, crop=True):
    """(calendar, wide q) for weekday quotes resampled to D, W or M."""
    dq = pd.read_parquet(path)
    dq["symbol"] = dq["symbol"].astype(str)
    dq["ts"] = dq["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    dq = dq[dq["ts"].dt.weekday < 5]

    def pick(s):
        v = s.dropna().unique()
        return float(v[0]) if len(v) == 1 and not np.isnan(v[0]) and v[0] > 0 else np.nan

    c = dq.groupby(["symbol", "ts"])["quote"].agg(pick).reset_index()
    good = c.dropna(subset=["quote"])
    if timeframe == "D":
        days = sorted(c["ts"].unique())
        if crop:
            days = [d for d in days if good["ts"].min() <= d <= good["ts"].max()]
        good = good.assign(period=good["ts"])
        calendar = days
    elif timeframe == "W":
        good = good.assign(period=good["ts"] + pd.to_timedelta(4 - good["ts"].dt.weekday, unit="D"))
        calendar = list(pd.date_range(good["period"].min(), good["period"].max(), freq="7D"))
    else:
        good = good.assign(period=good["ts"] + pd.offsets.MonthEnd(0))
        calendar = list(pd.date_range(good["period"].min(), good["period"].max(), freq="ME"))
    if symbols is not None:
        good = good[good["symbol"].isin(set(symbols))]
    wide = good.sort_values("ts").groupby(["period", "symbol"])["quote"].last().unstack("symbol").reindex(calendar)
    return calendar, wide[sorted(wide.columns)]


def picks(past, n):
    """Per period the top-n symbols with positive past, all or nothing."""
    out = {}
    for t, row in past.iterrows():
        cand = row[row > 0]
        if len(cand) >= n:
            out[t] = sorted(cand.index, key=lambda s: (-cand[s], s))[:n]
    return out


def curve(calendar, chosen, fut, n, cost, floor):
    rets = []
    for t in calendar:
        r = 0.0
        for s in chosen.get(t, []):
            f = fut.loc[t, s]
            r += 0.0 if pd.isna(f) else (f - math.log(1 + cost)) / n
        rets.append(r)
    out = pd.DataFrame({"ts": [pd.Timestamp(t).date() for t in calendar], "ret": rets})
    cum = out["ret"].cumsum()
    out["cum_ret"] = cum.clip(lower=-1.0) if floor else cum
    return out


def quotes_path(folder):
    return f"{data_dir(folder)}/daily_quotes.parquet"


def test_lookback_sweep(spark):
    folder = "sf0.1"
    calendar, wide = weekday_panel(quotes_path(folder), "M")
    logq = np.log(wide)
    r = logq - logq.shift(1)
    fut = r.shift(-1)
    got = research_jobs.lookback_sweep_job(spark, data_dir(folder)).toPandas()
    for k in (1, 3, 6, 12):
        past = (logq - logq.shift(k)).shift(1)
        for n in (10, 20):
            want = curve(calendar, picks(past, n), fut, n, 0.0, floor=False)
            part = got[(got["lookback"] == k) & (got["n"] == n)][["ts", "ret", "cum_ret"]]
            assert frames_equal(part.reset_index(drop=True), want) == [], (k, n)


def test_daily_signals_and_picks(spark):
    folder = "sf0.1"
    calendar, wide = weekday_panel(quotes_path(folder), "D", crop=False)
    r = np.log(wide) - np.log(wide.shift(1))
    past, fut = r.shift(1), r.shift(-1)
    chosen = picks(past, 20)
    rows = [(pd.Timestamp(t).date(), s, i + 1, past.loc[t, s]) for t, ss in chosen.items() for i, s in enumerate(ss)]
    want = pd.DataFrame(rows, columns=["ts", "symbol", "rank", "past"])
    base = data_dir(folder)
    got = research_jobs.top_n_signals_job(spark, base).toPandas()
    assert frames_equal(got, want) == []
    pos = research_jobs.position_returns_job(spark, base).toPandas()
    fut_rows = [(pd.Timestamp(t).date(), s, fut.loc[t, s]) for t, ss in chosen.items() for s in ss]
    want_pos = pd.DataFrame(fut_rows, columns=["ts", "symbol", "future"])
    want_pos["position_return"] = [0.0 if pd.isna(f) else (f - math.log(1.002)) / 20 for f in want_pos["future"]]
    assert frames_equal(pos, want_pos) == []
    counts = want.groupby("symbol").size().reset_index(name="times_picked")
    counts = counts.sort_values(["times_picked", "symbol"], ascending=[False, True]).head(20)
    counts.insert(0, "place", range(1, len(counts) + 1))
    got_most = research_jobs.most_selected_job(spark, base).toPandas()
    assert frames_equal(got_most, counts) == []
    last = calendar[-1]
    want_last = want[want["ts"] == pd.Timestamp(last).date()][["ts", "symbol", "rank"]]
    assert frames_equal(research_jobs.latest_picks_job(spark, base).toPandas(), want_last) == []


def _volatility(folder):
    v = pd.read_parquet(f"{data_dir(folder)}/market_volatility.parquet")
    v["day"] = pd.to_datetime(v["day"])
    v = v[(v["day"].dt.weekday < 5) & v["vol_portfolio"].notna()]
    v["ts"] = (v["day"] + pd.offsets.MonthEnd(0)).dt.date
    return v.sort_values("day").groupby("ts")["vol_portfolio"].last()


def test_strategy_vs_volatility_and_zscore(spark):
    folder = "sf0.1"
    calendar, wide = weekday_panel(quotes_path(folder), "M")
    r = np.log(wide) - np.log(wide.shift(1))
    past, fut = r.shift(1), r.shift(-1)
    vol = _volatility(folder)
    rows = []
    for n in range(10, 101, 5):
        c = curve(calendar, picks(past, n), fut, n, 0.002, True)
        pairs = c[c["ret"] != 0].merge(vol.rename("vol"), left_on="ts", right_index=True)
        k = len(pairs)
        corr = None
        if k >= 2 and pairs["ret"].std() > 0 and pairs["vol"].std() > 0:
            corr = float(np.corrcoef(pairs["ret"], pairs["vol"])[0, 1])
        rows.append(("M", n, k, corr))
    want = pd.DataFrame(rows, columns=["timeframe", "n", "n_pairs", "correlation"])
    got = research_jobs.strategy_vs_volatility_job(spark, data_dir(folder)).toPandas()
    assert frames_equal(got, want, rtol=1e-7) == []

    c = curve(calendar, picks(past, 50), fut, 50, 0.002, True)
    pairs = c[c["ret"] != 0].merge(vol.rename("vol"), left_on="ts", right_index=True)[["ts", "ret", "vol"]]
    for col in ("ret", "vol"):
        sd = pairs[col].std(ddof=0)
        pairs[f"z_{col}"] = (pairs[col] - pairs[col].mean()) / sd if sd != 0 else np.nan
    got_z = research_jobs.zscore_job(spark, data_dir(folder)).toPandas()
    assert frames_equal(got_z, pairs.reset_index(drop=True), rtol=1e-7) == []


@pytest.mark.parametrize("which", ["survivorship", "screened"])
def test_two_runs(spark, which):
    folder = "sf0.1"
    base = data_dir(folder)
    if which == "survivorship":
        members = products_jobs.universe_by_status_job(spark, base).filter("filter = 'ACTIVE'").toPandas()["symbol"]
        n, names = 20, ("all", "active")
        got = research_jobs.survivorship_free_backtest_job(spark, base).toPandas()
    else:
        members = products_jobs.screen_job(spark, base).toPandas()["symbol"]
        n, names = 10, ("members", "all")
        got = research_jobs.screened_momentum_backtest_job(spark, base).toPandas()
    calendar, wide = weekday_panel(quotes_path(folder), "W")
    r = np.log(wide) - np.log(wide.shift(1))
    past, fut = r.shift(1), r.shift(-1)
    full = curve(calendar, picks(past, n), fut, n, 0.002, True)
    sub_cols = [c for c in past.columns if c in set(members)]
    sub = curve(calendar, picks(past[sub_cols], n), fut, n, 0.002, True)
    if which == "survivorship":
        want = pd.DataFrame({"ts": full["ts"], "ret_all": full["ret"], "cum_all": full["cum_ret"],
                             "ret_active": sub["ret"], "cum_active": sub["cum_ret"]})
    else:
        want = pd.DataFrame({"ts": full["ts"], "ret_members": sub["ret"], "cum_members": sub["cum_ret"],
                             "ret_all": full["ret"], "cum_all": full["cum_ret"]})
    assert frames_equal(got, want) == []

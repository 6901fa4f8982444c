"""Technical indicators on each product's series of usable daily quotes.

Window indicators (moving averages, Bollinger bands, momentum, rate of
change, rolling Hurst) are built-in window expressions over
``partitionBy(symbol).orderBy(ts)``; a daily series has one row per day, so
a partition is bounded by the calendar.  Recursive indicators (EMA, MACD,
Wilder RSI) depend on their own previous value and run per symbol with
``applyInPandas``; the rolling Hurst exponent is vectorised across rows with
a pandas UDF over the window's values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.operators import quotes as Q
from tidemark.session import ship_package


def series(quotes: DataFrame) -> DataFrame:
    """(symbol, ts, c): each symbol's days with a usable quote."""
    return Q.usable_quotes(quotes).select("symbol", "ts", F.col("quote").alias("c"))


def _w() -> Window:
    return Window.partitionBy("symbol").orderBy("ts")


def moving_averages(s: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """SMA, linearly weighted MA (weights 1 oldest .. n newest) and Bollinger bands; null until n rows exist."""
    w = _w()
    frame = w.rowsBetween(-(n - 1), 0)
    full = F.count("c").over(frame) == n
    sma = F.avg("c").over(frame)
    weighted = sum(F.lit(float(n - j)) * F.lag("c", j).over(w) for j in range(n))
    wma = weighted / F.lit(n * (n + 1) / 2.0)
    sd = F.stddev_pop("c").over(frame)
    x = s.select("symbol", "ts", F.when(full, sma).alias("sma20"), F.when(full, wma).alias("wma20"),
                 F.when(full, sd).alias("_sd"))
    return x.select("symbol", "ts", "sma20", "wma20",
                    (F.col("sma20") + k * F.col("_sd")).alias("boll_upper"),
                    (F.col("sma20") - k * F.col("_sd")).alias("boll_lower"))


def rate_of_change(s: DataFrame, k: int = 10) -> DataFrame:
    """k-row momentum c[i] - c[i-k] and percent rate of change 100 * (c[i] / c[i-k] - 1)."""
    prev = F.lag("c", k).over(_w())
    return s.select("symbol", "ts", (F.col("c") - prev).alias("momentum10"),
                    (F.lit(100.0) * (F.try_divide(F.col("c"), prev) - 1)).alias("roc10"))


# --------------------------------------------------------------------------
# Recursive indicators
# --------------------------------------------------------------------------

def ema(c: np.ndarray, p: int) -> np.ndarray:
    """EMA seeded by the SMA of the first p values at row p-1; NaN before."""
    out = np.full(len(c), np.nan)
    if len(c) < p:
        return out
    a = 2.0 / (p + 1)
    e = float(np.mean(c[:p]))
    out[p - 1] = e
    for i in range(p, len(c)):
        e = a * c[i] + (1 - a) * e
        out[i] = e
    return out


def wilder_rsi(c: np.ndarray, p: int = 14) -> np.ndarray:
    """Wilder's RSI: seeded by plain means over the first p changes, then (13*prev + x)/14 smoothing."""
    out = np.full(len(c), np.nan)
    if len(c) <= p:
        return out
    d = np.diff(c)
    gain, loss = np.maximum(d, 0.0), np.maximum(-d, 0.0)
    g, lo = float(np.mean(gain[:p])), float(np.mean(loss[:p]))

    def rsi(g: float, lo: float) -> float:
        if lo == 0:
            return 50.0 if g == 0 else 100.0
        return 100.0 - 100.0 / (1.0 + g / lo)

    out[p] = rsi(g, lo)
    for i in range(p + 1, len(c)):
        g = ((p - 1) * g + gain[i - 1]) / p
        lo = ((p - 1) * lo + loss[i - 1]) / p
        out[i] = rsi(g, lo)
    return out


RECURSIVE_SCHEMA = ("symbol string, ts timestamp, ema12 double, ema26 double, macd double, "
                    "signal double, hist double, rsi14 double")


def _recursive(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    c = pdf["c"].to_numpy(dtype=float)
    e12, e26 = ema(c, 12), ema(c, 26)
    macd = e12 - e26
    sig = np.full(len(c), np.nan)
    start = 25
    if len(c) > start:
        sig[start:] = ema(macd[start:], 9)
    out = pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(), "ts": pdf["ts"].to_numpy(),
        "ema12": e12, "ema26": e26, "macd": macd, "signal": sig, "hist": macd - sig,
        "rsi14": wilder_rsi(c, 14),
    })
    return out.replace({np.nan: None})


def recursive_indicators(s: DataFrame) -> DataFrame:
    """EMA 12 and 26, MACD 12/26/9 (signal seeded by the mean of its first 9 values) and RSI 14.

    One group per symbol: a daily series is at most a few thousand rows.
    """
    ship_package(s.sparkSession)
    return s.groupBy("symbol").applyInPandas(_recursive, RECURSIVE_SCHEMA)


# --------------------------------------------------------------------------
# Rolling Hurst exponent
# --------------------------------------------------------------------------

def chunk_sizes(n: int = 100) -> list[int]:
    """floor(10^(1 + k/4)) while below n - 1, plus n itself."""
    sizes, k = [], 0
    while True:
        s = int(np.floor(10 ** (1 + k / 4)))
        if s >= n - 1:
            break
        sizes.append(s)
        k += 1
    return sizes + [n]


def hurst_rs(x: np.ndarray) -> np.ndarray:
    """Simplified rescaled-range Hurst exponent of each row of ``x`` (rows x n values).

    Chunks are cut from the oldest value; per chunk R = max/min - 1 and S is
    the sample deviation of x[j]/x[j-1] - 1 inside it; chunks with R or S of
    0 are skipped.  H is the least-squares slope of log10(mean R/S) on
    log10(size); NaN below two usable sizes.
    """
    rows, n = x.shape
    logs, logrs = [], []
    for size in chunk_sizes(n):
        m = n // size
        c = x[:, : m * size].reshape(rows, m, size)
        r = c.max(axis=2) / c.min(axis=2) - 1.0
        ratios = c[:, :, 1:] / c[:, :, :-1] - 1.0
        s = ratios.std(axis=2, ddof=1) if size > 2 else np.zeros((rows, m))
        ok = (r != 0) & (s != 0) & np.isfinite(r) & np.isfinite(s)
        rs = np.where(ok, r / np.where(s == 0, 1.0, s), 0.0)
        cnt = ok.sum(axis=1)
        mean = np.where(cnt > 0, rs.sum(axis=1) / np.maximum(cnt, 1), np.nan)
        logs.append(np.full(rows, np.log10(size)))
        logrs.append(np.where(mean > 0, np.log10(np.where(mean > 0, mean, 1.0)), np.nan))
    lx, ly = np.stack(logs, axis=1), np.stack(logrs, axis=1)
    use = np.isfinite(ly)
    k = use.sum(axis=1)
    mx = np.where(use, lx, 0).sum(axis=1) / np.maximum(k, 1)
    my = np.where(use, ly, 0).sum(axis=1) / np.maximum(k, 1)
    dx = np.where(use, lx - mx[:, None], 0)
    dy = np.where(use, ly - my[:, None], 0)
    sxx = (dx * dx).sum(axis=1)
    slope = np.where((k >= 2) & (sxx > 0), (dx * dy).sum(axis=1) / np.where(sxx > 0, sxx, 1.0), np.nan)
    return slope


@F.pandas_udf(DoubleType())
def _hurst_udf(windows: pd.Series) -> pd.Series:
    out = np.full(len(windows), np.nan)
    full = [i for i, w in enumerate(windows) if w is not None and len(w) == 100]
    if full:
        x = np.stack([np.asarray(windows.iloc[i], dtype=float) for i in full])
        out[full] = hurst_rs(x)
    return pd.Series(out).replace({np.nan: None})


def rolling_hurst(quotes: DataFrame, window: int = 100, lag: int = 2) -> DataFrame:
    """Hurst exponent of ln quote over rows i-(window+lag-1) .. i-lag of each symbol's own days.

    Days with a missing quote stay as null rows; a window that holds a null,
    or starts before the first row, gives null.
    """
    if window != 100:
        raise ValueError("the rolling Hurst window is 100 values")
    ship_package(quotes.sparkSession)
    clean = Q.clean_quotes(quotes)
    w = _w()
    frame = w.rowsBetween(-(window + lag - 1), -lag)
    x = F.log("quote")
    vals = F.collect_list(x).over(frame)
    n_vals = F.count(x).over(frame)
    rows = F.count(F.lit(1)).over(frame)
    y = clean.select("symbol", "ts", "quote",
                     F.when((n_vals == window) & (rows == window), vals).alias("_x"))
    return y.select("symbol", "ts", "quote", _hurst_udf("_x").alias("hurst"))


def hurst_regime(h: DataFrame, high: float = 0.7, low: float = 0.3) -> DataFrame:
    """state 1 when H > high (trending), -1 when H < low (mean-reverting), else 0, also for null H."""
    state = F.when(F.col("hurst") > high, 1).when(F.col("hurst") < low, -1).otherwise(0)
    return h.withColumn("state", state.cast("int"))


# --------------------------------------------------------------------------
# User-defined indicators
# --------------------------------------------------------------------------

def custom_indicator(s: DataFrame, fn: Callable[[pd.Series], pd.Series], name: str) -> DataFrame:
    """Apply ``fn`` (close series -> indicator series, same length) to each symbol's series."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        vals = pd.Series(fn(pdf["c"].reset_index(drop=True)), dtype="float64")
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "ts": pdf["ts"].to_numpy(),
                             name: vals.to_numpy()}).replace({np.nan: None})
    ship_package(s.sparkSession)
    return s.groupBy("symbol").applyInPandas(run, f"symbol string, ts timestamp, {name} double")


def deepest_fall(values: Sequence[float]) -> float:
    """Largest loss from an earlier high, as a part of that high; 0 for values that never fall."""
    x = np.asarray(values)
    return float((1 - x / np.maximum.accumulate(x)).max())


def trailing_values(s: DataFrame, fn: Callable[[list[float]], float | None] = deepest_fall, window: int = 100) -> DataFrame:
    """``fn`` (numbers in time order -> one number) over each symbol's last ``window`` rows and over its whole series.

    ``window_value`` is null on the first ``window - 1`` rows; ``series_value`` is the same on all rows of a symbol.
    A result of None or NaN is null.  A daily series is bounded by the calendar, so a task holds one at a time.
    """
    if window < 1:
        raise ValueError("the window must have one row at least")

    def number(values: list[float]) -> float | None:
        value = fn(values)
        return None if value is None or np.isnan(value) else float(value)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        x = table.column("c").to_pylist()
        trailing = [number(x[i + 1 - window:i + 1]) if i + 1 >= window else None for i in range(len(x))]
        return pa.table({"symbol": table.column("symbol"), "ts": table.column("ts"), "window_value": pa.array(trailing, pa.float64()),
                         "series_value": pa.array([number(x)] * len(x), pa.float64())})

    ship_package(s.sparkSession)
    return s.groupBy("symbol").applyInArrow(run, "symbol string, ts timestamp, window_value double, series_value double")


INDICATORS: dict[str, Callable[..., DataFrame]] = {
    "ma": moving_averages,
    "roc": rate_of_change,
    "recursive": recursive_indicators,
}


def indicator_chain(s: DataFrame, steps: Sequence[tuple[str, dict]]) -> DataFrame:
    """Add several named indicators (each with keyword arguments) beside the series."""
    out = s
    for name, kwargs in steps:
        if name not in INDICATORS:
            raise ValueError(f"unknown indicator {name!r}; use one of {sorted(INDICATORS)}")
        ind = INDICATORS[name](s, **kwargs)
        out = out.join(ind, on=["symbol", "ts"], how="left")
    return out

"""Cross-sectional momentum: period returns, top-n picks, backtests and sweeps.

Rules (one period t of a daily, weekly or monthly calendar):

* q[t] is the symbol's last usable quote in the period, else null, and
  r[t] = ln q[t] - ln q[t-1] on consecutive calendar periods.
* The rank signal is ``past`` = r[t-1] (or a k-period factor at t-1).
* Period t picks the top n symbols with past > 0 (descending, ties by symbol),
  all or nothing: only when at least n qualify.
* Each pick earns (r[t+1] - ln(1 + cost)) / n, or 0 when r[t+1] is null.
* ret[t] is the sum over picks, 0 without picks; the curve is the running
  sum, optionally floored at -1 after summing.

Everything stays sparse: returns are computed on each symbol's own period
rows with a consecutive-index check, so no symbol x calendar grid is built.
Ranking partitions by period; a sweep ranks once up to its largest n and
expands each ranked row to the sizes it belongs to with ``explode``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.operators import quotes as Q
from tidemark.session import checkpoint

TIMEFRAMES = ("D", "W", "M")


@dataclass
class PeriodPanel:
    """``calendar``: (period date, pidx); ``quotes``: (symbol, pidx, q); ``returns``: (symbol, pidx, r)."""

    calendar: DataFrame
    quotes: DataFrame
    returns: DataFrame


def period_panel(quotes: DataFrame, timeframe: str = "D", crop: bool = True) -> PeriodPanel:
    """Weekday quotes resampled to ``timeframe`` with their log returns.

    D: weekdays with any row; W: Fridays; M: month ends.  For W and M the
    calendar is every period from the first to the last period with a quote;
    for D it is the days with rows, cropped to the same bounds when ``crop``.
    """
    clean = Q.clean_quotes(Q.weekday_rows(quotes))
    if timeframe == "D":
        calendar = Q.day_calendar(clean, crop=crop).select(F.to_date("ts").alias("period"), F.col("idx").alias("pidx"))
        good = clean.filter(F.col("quote").isNotNull())
        q = good.join(F.broadcast(calendar), F.to_date(good.ts) == calendar.period).select(
            "symbol", "pidx", F.col("quote").alias("q"))
    elif timeframe in ("W", "M"):
        good = clean.filter(F.col("quote").isNotNull())
        if timeframe == "W":
            period = cal.week_ending_friday("ts")
        else:
            period = cal.month_end("ts")
        per = good.select("symbol", "ts", "quote", period.alias("period"))
        last = per.groupBy("symbol", "period").agg(F.max_by("quote", "ts").alias("q"))
        bounds = last.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
        if timeframe == "W":
            seq = F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))
            calendar = bounds.select(F.explode(seq).alias("period"))
            calendar = calendar.select("period", cal.week_index("period").alias("pidx"))
            q = last.select("symbol", cal.week_index("period").alias("pidx"), "q")
        else:
            seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
            calendar = bounds.select(F.explode(seq).alias("m")).select(F.last_day("m").alias("period"))
            calendar = calendar.select("period", cal.month_index("period").alias("pidx"))
            q = last.select("symbol", cal.month_index("period").alias("pidx"), "q")
        q = q.withColumn("pidx", F.col("pidx").cast("bigint"))
        calendar = calendar.withColumn("pidx", F.col("pidx").cast("bigint"))
    else:
        raise ValueError(f"unknown timeframe {timeframe!r}; use D, W or M")
    if timeframe == "D":
        q = q.withColumn("pidx", F.col("pidx").cast("bigint"))
        calendar = calendar.withColumn("pidx", F.col("pidx").cast("bigint"))
    # The period table is small next to the quotes it summarises (one row per
    # symbol and period) and every later step reads it several times, so it is
    # written once to the checkpoint folder instead of being recomputed from
    # the raw quotes in each branch of the plan.
    calendar = checkpoint(calendar)
    q = checkpoint(q)
    w = Window.partitionBy("symbol").orderBy("pidx")
    prev_q, prev_i = F.lag("q").over(w), F.lag("pidx").over(w)
    r = checkpoint(q.select(
        "symbol", "pidx",
        F.when(prev_i == F.col("pidx") - 1, F.log("q") - F.log(prev_q)).alias("r"),
    ).filter(F.col("r").isNotNull()))
    return PeriodPanel(calendar=calendar, quotes=q, returns=r)


def lagged_signals(panel: PeriodPanel) -> DataFrame:
    """(symbol, pidx, past, future): past = r[t-1] > 0, future = r[t+1] (nullable).

    A signal exists for every period t whose previous period has a positive
    return, even when the symbol has no quote at t itself.
    """
    past = panel.returns.filter(F.col("r") > 0).select(
        "symbol", (F.col("pidx") + 1).alias("pidx"), F.col("r").alias("past"))
    past = past.join(F.broadcast(panel.calendar.select("pidx")), on="pidx", how="left_semi")
    future = panel.returns.select("symbol", (F.col("pidx") - 1).alias("pidx"), F.col("r").alias("future"))
    return past.join(future, on=["symbol", "pidx"], how="left")


def factor_signals(panel: PeriodPanel, lookbacks: Sequence[int]) -> DataFrame:
    """(symbol, lookback, pidx, past, future) with past = ln q[t-1] - ln q[t-1-k] > 0."""
    ks = F.explode(F.array(*[F.lit(int(k)) for k in lookbacks]))
    now = panel.quotes.select("symbol", "pidx", "q", ks.alias("lookback"))
    back = panel.quotes.select("symbol", F.col("pidx").alias("pidx_back"), F.col("q").alias("q_back"))
    f = now.join(back, (now.symbol == back.symbol) & (back.pidx_back == now.pidx - now.lookback)).select(
        now.symbol, now.lookback, (now.pidx + 1).alias("pidx"), (F.log(now.q) - F.log(back.q_back)).alias("past"),
    ).filter(F.col("past") > 0)
    f = f.join(F.broadcast(panel.calendar.select("pidx")), on="pidx", how="left_semi")
    future = panel.returns.select("symbol", (F.col("pidx") - 1).alias("pidx"), F.col("r").alias("future"))
    return f.join(future, on=["symbol", "pidx"], how="left")


def rank_signals(signals: DataFrame, max_n: int, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``rank`` (1 = best past, ties by symbol) and ``n_qualified`` per (groups, period).

    Only ranks up to ``max_n`` are kept: the filter on ``row_number`` lets
    Spark cut each period to its top rows before the window (WindowGroupLimit).
    """
    keys = [*groups, "pidx"]
    counts = signals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_qualified"))
    w = Window.partitionBy(*keys).orderBy(F.desc("past"), F.asc("symbol"))
    ranked = signals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max_n)
    return ranked.join(counts, on=keys, how="inner")


def picks(ranked: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Expands ranked rows to the portfolio sizes they belong to: rank <= n <= n_qualified."""
    ns = F.explode(F.array(*[F.lit(int(n)) for n in sizes]))
    x = ranked.select("*", ns.alias("n"))
    return x.filter((F.col("rank") <= F.col("n")) & (F.col("n_qualified") >= F.col("n")))


def position_return(future: str, n: str, cost: float) -> F.Column:
    """(future - ln(1 + cost)) / n, or 0 when the future return is missing."""
    return F.when(F.col(future).isNull(), F.lit(0.0)).otherwise(
        (F.col(future) - F.lit(math.log(1.0 + cost))) / F.col(n))


def period_curve(
    picked: DataFrame,
    calendar: DataFrame,
    grid_keys: Sequence[str],
    grid: Sequence[tuple],
    cost: float,
    floor: float | None = -1.0,
) -> DataFrame:
    """ret and cum_ret for every (grid point, calendar period).

    ``grid`` lists the parameter tuples (matching ``grid_keys``) that get a
    curve; periods without picks return 0.
    """
    keys = list(grid_keys)
    rets = picked.groupBy(*keys, "pidx").agg(F.sum(position_return("future", "n", cost)).alias("ret"))
    points = F.explode(F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, point)]) for point in grid
    ]))
    full = calendar.select("period", "pidx", points.alias("_g")).select(
        "period", "pidx", *[F.col(f"_g.{k}").alias(k) for k in keys])
    x = full.join(rets, on=[*keys, "pidx"], how="left").withColumn("ret", F.coalesce("ret", F.lit(0.0)))
    w = Window.partitionBy(*keys).orderBy("pidx").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("ret").over(w)
    if floor is not None:
        cum = F.greatest(cum, F.lit(float(floor)))
    return x.select(*keys, F.col("period").alias("ts"), "ret", cum.alias("cum_ret"))


def backtest(quotes: DataFrame, timeframe: str = "D", n: int = 50, cost: float = 0.002,
             floor: float | None = -1.0) -> DataFrame:
    """One momentum backtest: (ts, ret, cum_ret) per calendar period."""
    return top_n_sweep(quotes, [timeframe], [n], cost, floor).select("ts", "ret", "cum_ret")


def top_n_sweep(quotes: DataFrame, timeframes: Sequence[str] = TIMEFRAMES,
                sizes: Sequence[int] = tuple(range(10, 101, 5)), cost: float = 0.002,
                floor: float | None = -1.0) -> DataFrame:
    """The backtest over a grid of sizes for each timeframe, ranking once per timeframe."""
    out = None
    for tf in timeframes:
        panel = period_panel(quotes, tf, crop=True)
        ranked = rank_signals(lagged_signals(panel), max(sizes))
        picked = picks(ranked, sizes)
        curve = period_curve(picked, panel.calendar, ["n"], [(int(n),) for n in sizes], cost, floor)
        curve = curve.select(F.lit(tf).alias("timeframe"), F.col("n").cast("int").alias("n"), "ts", "ret", "cum_ret")
        out = curve if out is None else out.unionByName(curve)
    return out


def lookback_sweep(quotes: DataFrame, lookbacks: Sequence[int] = (1, 3, 6, 12),
                   sizes: Sequence[int] = (10, 20, 50, 100), cost: float = 0.0,
                   floor: float | None = None) -> DataFrame:
    """Monthly backtests ranked on k-month factors; cost-free and unfloored by default."""
    panel = period_panel(quotes, "M", crop=True)
    ranked = rank_signals(factor_signals(panel, lookbacks), max(sizes), groups=["lookback"])
    picked = picks(ranked, sizes)
    grid = [(int(k), int(n)) for k in lookbacks for n in sizes]
    curve = period_curve(picked, panel.calendar, ["lookback", "n"], grid, cost, floor)
    return curve.select(F.col("lookback").cast("int").alias("lookback"), F.col("n").cast("int").alias("n"),
                        "ts", "ret", "cum_ret")


def daily_picks(quotes: DataFrame, n: int = 20, timeframe: str = "D", crop: bool = False) -> tuple[DataFrame, PeriodPanel]:
    """The picks of every period: (ts, symbol, rank, past, future)."""
    panel = period_panel(quotes, timeframe, crop=crop)
    ranked = rank_signals(lagged_signals(panel), n)
    chosen = ranked.filter(F.col("n_qualified") >= n).join(F.broadcast(panel.calendar), on="pidx")
    return chosen.select(F.col("period").alias("ts"), "symbol", F.col("rank").cast("int").alias("rank"),
                         "past", "future", "pidx"), panel


def top_n_signals(quotes: DataFrame, n: int = 20) -> DataFrame:
    p, _ = daily_picks(quotes, n)
    return p.select("ts", "symbol", "rank", "past")


def position_returns(quotes: DataFrame, n: int = 20, cost: float = 0.002) -> DataFrame:
    """Each pick's next-period return, net of cost, divided by the portfolio size."""
    p, _ = daily_picks(quotes, n)
    return p.withColumn("_n", F.lit(float(n))).select(
        "ts", "symbol", "future", position_return("future", "_n", cost).alias("position_return"))


def latest_picks(quotes: DataFrame, n: int = 20) -> DataFrame:
    """Picks of the last calendar day; none when that day has no picks."""
    p, panel = daily_picks(quotes, n)
    last = panel.calendar.agg(F.max("pidx").alias("pidx"))
    return p.join(F.broadcast(last), on="pidx", how="left_semi").select("ts", "symbol", "rank")


def most_selected(quotes: DataFrame, n: int = 20, top: int = 20) -> DataFrame:
    """The ``top`` symbols picked most often (ties by symbol), with their place."""
    p, _ = daily_picks(quotes, n)
    counts = p.groupBy("symbol").agg(F.count(F.lit(1)).alias("times_picked"))
    best = counts.orderBy(F.desc("times_picked"), F.asc("symbol")).limit(top)
    w = Window.orderBy(F.desc("times_picked"), F.asc("symbol"))
    return best.select(F.row_number().over(w).cast("int").alias("place"), "symbol", "times_picked")


# --------------------------------------------------------------------------
# Comparison with market volatility
# --------------------------------------------------------------------------

def monthly_volatility(vol: DataFrame) -> DataFrame:
    """Weekday, non-null benchmark volatility: last value per month, labelled by month end."""
    v = vol.filter(cal.is_weekday("day") & F.col("vol_portfolio").isNotNull() & ~F.isnan("vol_portfolio"))
    return v.groupBy(cal.month_end("day").alias("ts")).agg(F.max_by("vol_portfolio", "day").alias("vol"))


def volatility_pairs(curves: DataFrame, vol: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Months present in both with a non-zero strategy return."""
    mv = monthly_volatility(vol)
    return curves.filter(F.col("ret") != 0).join(mv, on="ts", how="inner").select(*keys, "ts", "ret", "vol")


def align_with_volatility(curves: DataFrame, vol: DataFrame) -> DataFrame:
    """Non-zero returns of ``curves`` (timeframe, ts, ret) beside the last benchmark volatility of the same period.

    Volatility is resampled as the quotes are: weekdays (D), weeks ending on Friday (W) and month ends (M).
    """
    known = vol.filter(cal.is_weekday("day") & F.col("vol_portfolio").isNotNull() & ~F.isnan("vol_portfolio"))
    ends = {"D": F.to_date("day"), "W": cal.week_ending_friday("day"), "M": cal.month_end("day")}
    periods = F.explode(F.array(*(F.struct(F.lit(k).alias("timeframe"), v.alias("ts")) for k, v in ends.items())))
    resampled = (known.select("day", "vol_portfolio", periods.alias("p")).groupBy("p.timeframe", "p.ts")
                 .agg(F.max_by("vol_portfolio", "day").alias("vol")))
    return curves.filter("ret != 0").join(resampled, ["timeframe", "ts"]).select("timeframe", "ts", "ret", "vol")


def correlation(pairs: DataFrame, keys: Sequence[str], grid: Sequence[tuple] | None = None) -> DataFrame:
    """Pearson correlation per key; null below two pairs or for a constant side.

    With ``grid`` (the key tuples of every run), runs without pairs get a row
    with ``n_pairs`` 0 and a null correlation.
    """
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("ret", "vol").alias("cov"),
        F.stddev_samp("ret").alias("sr"),
        F.stddev_samp("vol").alias("sv"),
    )
    corr = F.when(F.col("n_pairs") >= 2, F.try_divide(F.col("cov"), F.col("sr") * F.col("sv")))
    out = g.select(*keys, "n_pairs", corr.alias("correlation"))
    if grid is None:
        return out
    runs = pairs.sparkSession.createDataFrame(
        [tuple(p) for p in grid], ", ".join(f"{k} {t}" for k, t in zip(keys, _types(pairs, keys))))
    return runs.join(out, on=list(keys), how="left").select(
        *keys, F.coalesce("n_pairs", F.lit(0).cast("bigint")).alias("n_pairs"), "correlation")


def _types(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [df.schema[c].dataType.simpleString() for c in cols]


def zscores(pairs: DataFrame) -> DataFrame:
    """Standardise ret and vol over the pairs with the population deviation; null if it is 0.

    The pairs are one row per month, so the statistics use a window over the
    whole (small) pairs table.
    """
    everything = Window.partitionBy()

    def z(c: str) -> F.Column:
        sd = F.stddev_pop(c).over(everything)
        return F.when(sd != 0, (F.col(c) - F.avg(c).over(everything)) / sd)

    return pairs.select("ts", "ret", "vol", z("ret").alias("z_ret"), z("vol").alias("z_vol"))

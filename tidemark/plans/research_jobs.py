"""Momentum research jobs: signals, backtests, sweeps and their comparison with volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import correlations as C
from tidemark.operators import momentum as M
from tidemark.operators import screens as S
from tidemark.session import ensure_utc
from tidemark.sources.tables import read_table


def _quotes(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "daily_quotes")


def momentum_backtest_job(spark: SparkSession, base: str, timeframe: str = "D", n: int = 50,
                          cost: float = 0.002) -> DataFrame:
    """Hold the n products with the best positive past return each period, net of cost."""
    return M.backtest(_quotes(spark, base), timeframe, n, cost)


def top_n_sweep_job(spark: SparkSession, base: str) -> DataFrame:
    """The backtest for n = 10, 15, ..., 100 at daily, weekly and monthly rebalancing."""
    return M.top_n_sweep(_quotes(spark, base))


def lookback_sweep_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cost-free backtests over lookbacks 1, 3, 6, 12 and sizes 10, 20, 50, 100."""
    return M.lookback_sweep(_quotes(spark, base))


def top_n_signals_job(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Per day the n products with the largest positive past return, all or nothing."""
    return M.top_n_signals(_quotes(spark, base), n)


def position_returns_job(spark: SparkSession, base: str, n: int = 20, cost: float = 0.002) -> DataFrame:
    """Each daily pick's next-day return net of cost, divided by n."""
    return M.position_returns(_quotes(spark, base), n, cost)


def latest_picks_job(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The picks of the last calendar day."""
    return M.latest_picks(_quotes(spark, base), n)


def most_selected_job(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The 20 products picked most often by the daily rule."""
    return M.most_selected(_quotes(spark, base), n)


def strategy_vs_volatility_job(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each monthly sweep backtest with benchmark volatility."""
    sizes = list(range(10, 101, 5))
    sweep = M.top_n_sweep(_quotes(spark, base), ["M"], sizes)
    vol = read_table(spark, base, "market_volatility")
    pairs = M.volatility_pairs(sweep, vol, keys=["timeframe", "n"])
    return M.correlation(pairs, ["timeframe", "n"], grid=[("M", n) for n in sizes])


def align_with_volatility_job(spark: SparkSession, base: str, n: int = 10, cost: float = 0.002) -> DataFrame:
    """Daily, weekly and monthly momentum returns beside benchmark volatility resampled the same way."""
    curves = M.top_n_sweep(_quotes(spark, base), sizes=[n], cost=cost)
    return M.align_with_volatility(curves, read_table(spark, base, "market_volatility"))


def zscore_job(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Monthly momentum returns and market volatility standardised over their shared months."""
    curve = M.backtest(_quotes(spark, base), "M", n)
    vol = read_table(spark, base, "market_volatility")
    return M.zscores(M.volatility_pairs(curve, vol))


def _two_runs(quotes: DataFrame, members: DataFrame, timeframe: str, n: int, cost: float,
              names: tuple[str, str]) -> DataFrame:
    """The backtest over all symbols and over ``members`` on the same calendar, side by side."""
    panel = M.period_panel(quotes, timeframe, crop=True)
    sig = M.lagged_signals(panel)
    tagged = sig.withColumn("run", F.lit("all")).unionByName(
        sig.join(members.select("symbol").distinct(), on="symbol", how="left_semi").withColumn("run", F.lit("subset")))
    ranked = M.rank_signals(tagged, n, groups=["run"])
    picked = M.picks(ranked, [n])
    curve = M.period_curve(picked, panel.calendar, ["run"], [("all",), ("subset",)], cost)
    a, b = names
    wide = curve.groupBy("ts").agg(
        F.max(F.when(F.col("run") == "all", F.col("ret"))).alias(f"ret_{a}"),
        F.max(F.when(F.col("run") == "all", F.col("cum_ret"))).alias(f"cum_{a}"),
        F.max(F.when(F.col("run") == "subset", F.col("ret"))).alias(f"ret_{b}"),
        F.max(F.when(F.col("run") == "subset", F.col("cum_ret"))).alias(f"cum_{b}"),
    )
    return wide


def survivorship_free_backtest_job(spark: SparkSession, base: str, n: int = 20, cost: float = 0.002) -> DataFrame:
    """Weekly backtest over all products versus products currently listed ACTIVE."""
    products = S.universe(read_table(spark, base, "universe_pages"))
    active = products.filter(F.col("status") == "ACTIVE")
    x = _two_runs(_quotes(spark, base), active, "W", n, cost, ("all", "active"))
    return x.select("ts", "ret_all", "cum_all", "ret_active", "cum_active")


def screened_momentum_backtest_job(spark: SparkSession, base: str, n: int = 10, cost: float = 0.002) -> DataFrame:
    """Weekly backtest restricted to the return/drawdown screen's members, beside the unrestricted run."""
    metrics = read_table(spark, base, "screen_metrics")
    members = S.screen(metrics, S.RETURN_DRAWDOWN)
    x = _two_runs(_quotes(spark, base), members, "W", n, cost, ("all", "members"))
    return x.select("ts", "ret_members", "cum_members", "ret_all", "cum_all")


def pair_correlations_job(spark: SparkSession, base: str, min_days: int = 60) -> DataFrame:
    """Correlation of daily returns for every pair of products, to build a portfolio of uncorrelated ones."""
    return C.pair_correlations(_quotes(spark, base), min_days)


def score_return_study_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether investable attributes predict returns: their weekly correlation with the next week's return."""
    return C.score_return_study(read_table(spark, base, "score_history"), _quotes(spark, base))

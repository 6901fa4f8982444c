"""Jobs over the daily quote panel: alignment, returns, resampling, indicators, portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import nan_to_null
from tidemark.operators import indicators as ind
from tidemark.operators import portfolio as pf
from tidemark.operators import quotes as Q
from tidemark.session import ensure_utc, new_store_dir
from tidemark.sources import payloads, stores
from tidemark.sources.tables import read_table


def _quotes(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "daily_quotes")


def align_panel_job(spark: SparkSession, base: str) -> DataFrame:
    """Every product's daily quote on the union of all products' days, nulls in the holes."""
    return Q.align_panel(_quotes(spark, base))


def log_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily log returns on the aligned calendar; null where either day is missing."""
    return Q.log_returns(Q.panel_grid(_quotes(spark, base))).select("symbol", "ts", "log_return")


def simple_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily simple returns on the aligned calendar, carrying the last quote over holes."""
    return Q.simple_returns(Q.panel_grid(_quotes(spark, base))).select("symbol", "ts", "simple_return")


def cumulative_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of daily log returns, raw and floored at -1 after summing."""
    return Q.cumulative_returns(Q.panel_grid(_quotes(spark, base)))


def compounded_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Running compounded simple return over each product's span."""
    return Q.compounded_returns(Q.panel_grid(_quotes(spark, base)))


def shifted_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Log return beside the previous and next weekday's return."""
    return Q.shifted_returns(Q.panel_grid(_quotes(spark, base), weekdays_only=True))


def rolling_volatility_job(spark: SparkSession, base: str) -> DataFrame:
    """21-day rolling sample deviation of daily simple returns."""
    return Q.rolling_volatility(_quotes(spark, base))


def total_returns_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole-history return of each product four ways."""
    return Q.total_returns(_quotes(spark, base))


def resample_last_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly (ending Friday) and monthly last quote, labelled by period end."""
    return Q.resample_last(_quotes(spark, base))


def momentum_factor_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly k-month log momentum for k = 1, 3, 6, 12."""
    return Q.momentum_factor(_quotes(spark, base))


def quote_candles_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and monthly OHLC candles of daily quotes."""
    return Q.quote_candles(_quotes(spark, base))


def common_dates_job(spark: SparkSession, base: str, symbols=None) -> DataFrame:
    """Days on which every chosen product has a quote (default: the three with most days)."""
    return Q.common_dates(_quotes(spark, base), symbols)


def last_n_job(spark: SparkSession, base: str, n: int = 21) -> DataFrame:
    """The last and first n quote days of every product."""
    return Q.last_n(_quotes(spark, base), n)


def business_days_job(spark: SparkSession, base: str) -> DataFrame:
    """Quote rows on Monday to Friday."""
    return Q.business_days(_quotes(spark, base))


def time_range_job(spark: SparkSession, base: str, start="2020-01-01 00:00:00", end="2023-12-31 00:00:00",
                   as_of="2023-07-01") -> DataFrame:
    """Quote history cropped to [start, end] and to dates before as_of."""
    return Q.time_range(_quotes(spark, base), start, end, as_of)


def trailing_range_job(spark: SparkSession, base: str, as_of: str = "2024-03-15 00:00:00") -> DataFrame:
    """Quote history back from as_of for the ranges 1D to 2Y and ALL."""
    return Q.trailing_range(_quotes(spark, base), as_of)


def portfolio_curve_job(spark: SparkSession, base: str, symbols=None) -> DataFrame:
    """Equal-weight portfolio return and compounded curve over the products that moved."""
    return pf.portfolio_curve(_quotes(spark, base), symbols)


def moving_averages_job(spark: SparkSession, base: str) -> DataFrame:
    """20-day SMA, WMA and Bollinger bands."""
    return ind.moving_averages(ind.series(_quotes(spark, base)))


def rate_of_change_job(spark: SparkSession, base: str) -> DataFrame:
    """10-row momentum and percent rate of change."""
    return ind.rate_of_change(ind.series(_quotes(spark, base)))


def recursive_indicators_job(spark: SparkSession, base: str) -> DataFrame:
    """EMA 12/26, MACD 12/26/9 and Wilder RSI 14."""
    return ind.recursive_indicators(ind.series(_quotes(spark, base)))


def rolling_hurst_job(spark: SparkSession, base: str) -> DataFrame:
    """Rolling Hurst exponent over a lagged 100-row window of log quotes."""
    return ind.rolling_hurst(_quotes(spark, base)).select("symbol", "ts", "hurst")


def hurst_regime_board_job(spark: SparkSession, base: str) -> DataFrame:
    """Rolling Hurst exponent and regime state per product and day."""
    return ind.hurst_regime(ind.rolling_hurst(_quotes(spark, base)))


def load_score_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Score snapshots flattened to 17 typed fields."""
    ensure_utc(spark)
    return payloads.load_score_history(read_table(spark, base, "score_history"))


def quote_snapshot_job(spark: SparkSession, base: str, snapshot_date: str = "2024-03-15",
                       store: str | None = None) -> DataFrame:
    """Dated snapshots of quote and score histories; an existing snapshot is reused."""
    path = store or new_store_dir(spark, "snapshots")
    q = Q.distinct_rows(_quotes(spark, base))
    s = read_table(spark, base, "score_history").dropDuplicates().withColumns(
        {"dp": nan_to_null("dp"), "scores": F.transform("scores", nan_to_null)})
    stores.snapshot(spark, s, f"{path}/scores", snapshot_date)
    return stores.snapshot(spark, q, f"{path}/quotes", snapshot_date).select(
        "symbol", "ts", "quote", F.col("snapshot_date"))


def filled_panel_job(spark: SparkSession, base: str) -> DataFrame:
    """The aligned panel with each hole forward-filled and back-filled per product."""
    return Q.filled_panel(Q.align_panel(_quotes(spark, base)))


def indicator_chain_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily quotes with 20-day averages and bands, 10-row rate of change and recursive indicators beside them."""
    s = ind.series(_quotes(spark, base))
    return ind.indicator_chain(s, [("ma", {}), ("roc", {}), ("recursive", {})])


def custom_indicator_job(spark: SparkSession, base: str, fn=ind.deepest_fall, window: int = 100) -> DataFrame:
    """A function of the user's over each product's whole quote series and over every trailing window of it."""
    return ind.trailing_values(ind.series(_quotes(spark, base)), fn, window)

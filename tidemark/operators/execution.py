"""Execution-quality summaries over the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.stats import exact_median


def volatility_ratio(leverage: DataFrame) -> DataFrame:
    """The last element of each leverage line's volatility list (null when empty or missing)."""
    return leverage.select("symbol", "line_no", "ts", "periods", "list",
                           F.try_element_at("list", F.lit(-1)).alias("ratio"))


def complete_orders(orders: DataFrame) -> DataFrame:
    """Order-divergence rows with instrument, volume, latency and divergence all present."""
    return orders.dropna(subset=["instrument", "usd_volume", "latency", "divergence"])


def median_by_instrument(orders: DataFrame, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per (symbol, instrument) over all parsed rows; empty groups are absent."""
    x = orders.filter(F.col("instrument").isNotNull())
    return exact_median(x, ["symbol", "instrument"], value, out)


def execution_report(orders: DataFrame) -> DataFrame:
    """Per (symbol, instrument): order rows and median latency and divergence, before dropping incomplete rows."""
    x = orders.filter(F.col("instrument").isNotNull())
    n = x.groupBy("symbol", "instrument").agg(F.count(F.lit(1)).alias("n_orders"))
    lat = exact_median(x, ["symbol", "instrument"], "latency", "median_latency")
    div = exact_median(x, ["symbol", "instrument"], "divergence", "median_divergence")
    return n.join(lat, ["symbol", "instrument"], "left").join(div, ["symbol", "instrument"], "left")


def approx_median_latency(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median latency per instrument over all products (rank error about n / accuracy)."""
    x = orders.filter(F.col("instrument").isNotNull() & F.col("latency").isNotNull())
    return x.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency", 0.5, accuracy).alias("median_latency"),
    )

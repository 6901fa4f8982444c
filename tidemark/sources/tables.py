"""Landed Parquet tables, one file or folder per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKET_TABLES = (
    "ticks", "daily_quotes", "universe_pages", "screen_metrics", "score_history", "feed_lines",
    "quote_feed", "investor_accounts", "investor_orders", "investor_trades", "market_volatility",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))

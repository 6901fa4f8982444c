"""Execution-feed jobs: typed feeds, parse quality and execution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import execution as X
from tidemark.session import ensure_utc, new_store_dir
from tidemark.sources import feeds
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "feed_lines")


def order_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Complete order execution records per product."""
    return X.complete_orders(feeds.parse_feed(_lines(spark, base), "ORDER_DIVERGENCE"))


def median_latency_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact median latency per product and instrument."""
    od = feeds.parse_feed(_lines(spark, base), "ORDER_DIVERGENCE")
    return X.median_by_instrument(od, "latency", "median_latency")


def median_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact median divergence per product and instrument."""
    od = feeds.parse_feed(_lines(spark, base), "ORDER_DIVERGENCE")
    return X.median_by_instrument(od, "divergence", "median_divergence")


def approx_median_latency_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median latency per instrument over all products."""
    return X.approx_median_latency(feeds.parse_feed(_lines(spark, base), "ORDER_DIVERGENCE"))


def return_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily quote beside the quote after average divergence, bad numbers as nulls."""
    return feeds.parse_feed(_lines(spark, base), "RETURN_DIVERGENCE")


def monthly_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Average and monthly divergence per product and month."""
    return feeds.parse_feed(_lines(spark, base), "MONTHLY_DIVERGENCE")


def daily_fixed_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily profit difference under a fixed divergence, as delivered."""
    return feeds.parse_feed(_lines(spark, base), "DAILY_FIXED_DIVERGENCE")


def daily_real_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily profit difference under the investors' real divergence, as delivered."""
    return feeds.parse_feed(_lines(spark, base), "DAILY_REAL_DIVERGENCE")


def volatility_ratio_job(spark: SparkSession, base: str) -> DataFrame:
    """Each leverage line's last volatility ratio."""
    return X.volatility_ratio(feeds.parse_feed(_lines(spark, base), "AVG_LEVERAGE"))


def scan_analytics_job(spark: SparkSession, base: str) -> DataFrame:
    """Parse quality per product and feed: lines, blanks, parsed rows, incomplete rows."""
    return feeds.parse_quality(_lines(spark, base))


def execution_feed_report_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write every feed as a typed table, then report medians per product and instrument."""
    path = store or new_store_dir(spark, "feeds")
    lines = _lines(spark, base)
    for feed, table in feeds.all_feeds(lines).items():
        table.write.mode("overwrite").parquet(f"{path}/{feed.lower()}")
    quality = feeds.parse_quality(lines)
    quality.withColumn("n_failed", F.expr("n_lines - n_blank - n_rows")).write.mode("overwrite").parquet(f"{path}/parse_quality")
    od = spark.read.parquet(f"{path}/order_divergence")
    return X.execution_report(od).select("symbol", "instrument", "n_orders", "median_latency",
                                         F.col("median_divergence"))

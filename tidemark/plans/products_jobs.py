"""Product universe and metric-screen jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import screens as S
from tidemark.session import checkpoint, ensure_utc, new_store_dir
from tidemark.sources.tables import read_table


def _products(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return S.universe(read_table(spark, base, "universe_pages"))


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "screen_metrics")


def universe_refresh_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Flatten listing pages into one product table (ACTIVE and DELETED kept) and write it."""
    path = store or new_store_dir(spark, "products")
    _products(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def universe_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Products filtered by status ACTIVE, DELETED and ALL."""
    return S.universe_by_status(_products(spark, base))


def universe_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Products per status and in total."""
    return S.universe_counts(_products(spark, base))


def search_symbols_job(spark: SparkSession, base: str, text: str = "AB", names=()) -> DataFrame:
    """Products whose name contains a text, plus an explicit list."""
    return S.search_symbols(_products(spark, base), text, names)


def split_symbol_job(spark: SparkSession, base: str, suffix: str = "4.20") -> DataFrame:
    """Full product codes composed from ticker and risk suffix, and split back."""
    return S.split_symbol(_products(spark, base), suffix)


def screen_job(spark: SparkSession, base: str, rules=S.RETURN_DRAWDOWN) -> DataFrame:
    """Products passing every rule of one screen."""
    return S.screen(_metrics(spark, base), rules)


def screen_members_job(spark: SparkSession, base: str) -> DataFrame:
    """Members and member counts of the seven named screens."""
    return S.member_counts(S.screen_members(_metrics(spark, base), S.NAMED_SCREENS))


def screen_dashboard_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Daily quote history of each named screen's members; ``screen_sizes`` and ``screens_union`` are kept below ``store``."""
    ensure_utc(spark)
    path = store or new_store_dir(spark, "screen_dashboard")
    members = checkpoint(S.screen_members(_metrics(spark, base), S.NAMED_SCREENS))
    S.screen_sizes(members).write.mode("overwrite").parquet(f"{path}/screen_sizes")
    S.screens_union(members).write.mode("overwrite").parquet(f"{path}/screens_union")
    return S.screen_quotes(members, read_table(spark, base, "daily_quotes"))


def screen_intersect_job(spark: SparkSession, base: str) -> DataFrame:
    """Screened products that are also listed in the universe."""
    return S.screen_intersect(S.screen(_metrics(spark, base)), _products(spark, base))


def ranked_page_job(spark: SparkSession, base: str, metric: str = "return", period: str = "12m",
                    order: str = "DESC", page: int = 0, per_page: int = 50) -> DataFrame:
    """One page of products ranked by a metric over a period."""
    return S.ranked_page(_metrics(spark, base), metric, period, order, page, per_page)


def screen_sizes_job(spark: SparkSession, base: str) -> DataFrame:
    """Member count of each named screen (screens without members give no row)."""
    return S.screen_sizes(S.screen_members(_metrics(spark, base), S.NAMED_SCREENS))


def screens_union_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct products passing any of the named screens."""
    return S.screens_union(S.screen_members(_metrics(spark, base), S.NAMED_SCREENS))

"""Investor account, order and trade jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import is_usable_price
from tidemark.operators import accounts as A
from tidemark.session import ensure_utc
from tidemark.sources.tables import read_table
from tidemark.streaming.quotes import parse_messages


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def load_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order records with stop-loss and take-profit flattened."""
    return A.load_orders(_t(spark, base, "investor_orders"))


def latest_order_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Each order's current state from the event log."""
    return A.latest_order_status(_t(spark, base, "investor_orders"))


def orders_by_status_job(spark: SparkSession, base: str, status: str = "PENDING", account_id=None,
                         symbol=None) -> DataFrame:
    """Orders in a given current status, optionally of one account and product."""
    return A.orders_by_status(_t(spark, base, "investor_orders"), status, account_id, symbol)


def order_page_job(spark: SparkSession, base: str, status: str = "PENDING", page: int = 0,
                   per_page: int = 20) -> DataFrame:
    """One page of each account's conditional orders in a status, newest first."""
    return A.order_page(_t(spark, base, "investor_orders"), status, page, per_page)


def trades_by_status_job(spark: SparkSession, base: str, status: str = "OPEN", account_id=None,
                         symbol=None) -> DataFrame:
    """Open or closed trades by account and product."""
    return A.trades_by_status(_t(spark, base, "investor_trades"), status, account_id, symbol)


def open_positions_job(spark: SparkSession, base: str) -> DataFrame:
    """Current positions per account and product from open trades."""
    return A.open_positions(_t(spark, base, "investor_trades"))


def account_lookup_job(spark: SparkSession, base: str, ids=None) -> DataFrame:
    """Existence, leverage and opening time of requested accounts (default: every account in orders)."""
    accounts = _t(spark, base, "investor_accounts")
    req = A.requested_ids(ids, spark) if ids is not None else _t(spark, base, "investor_orders").select("account_id")
    return A.account_lookup(accounts, req)


def investor_account_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per account: leverage, open trades and exposure, pending and executed orders."""
    return A.account_report(_t(spark, base, "investor_accounts"), _t(spark, base, "investor_orders"),
                            _t(spark, base, "investor_trades"))


def lookup_by_id_job(spark: SparkSession, base: str, requests: DataFrame | None = None) -> DataFrame:
    """Trades and orders for a batch of (account_id, kind, id) requests, by default those of every trade."""
    trades = _t(spark, base, "investor_trades")
    return A.lookup_by_id(A.requests_of_trades(trades) if requests is None else requests, trades, _t(spark, base, "investor_orders"))


def account_profit_job(spark: SparkSession, base: str) -> DataFrame:
    """Profit of every account, realised and at the latest live quotes."""
    quotes = parse_messages(_t(spark, base, "quote_feed")).filter(is_usable_price("quote"))
    latest = quotes.groupBy("symbol").agg(F.max_by("quote", F.struct("ts", "msg_id")).alias("quote"))
    return A.account_profit(_t(spark, base, "investor_trades"), latest)

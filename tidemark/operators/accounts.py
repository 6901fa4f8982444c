"""Investor accounts, the order event log, trades and positions.

The order log holds one row per order and status change.  An order's
current state is its row with the latest ``updated_ts``; on a tie a status
other than PENDING wins, then the smaller status text.  That choice is one
``min_by`` per order id, a partial aggregate that combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import is_usable_price

ORDER_STATUSES = ("PENDING", "EXECUTED", "REJECTED", "CANCELLED", "DELETED")
TRADE_STATUSES = ("OPEN", "CLOSED")

ORDER_COLUMNS = ["order_id", "account_id", "symbol", "kind", "side", "type", "amount", "quote",
                 "stop_loss", "take_profit", "created_ts", "status", "updated_ts"]


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Split the optional thresholds struct into stop_loss and take_profit."""
    cols = [c for c in orders.columns if c != "thresholds"]
    x = orders.select(*cols,
                      F.col("thresholds.quote_stop_loss").alias("stop_loss"),
                      F.col("thresholds.quote_take_profit").alias("take_profit"))
    return x.select(*ORDER_COLUMNS)


def load_orders(orders: DataFrame) -> DataFrame:
    """Distinct order records with flattened thresholds."""
    return flatten_orders(orders.dropDuplicates())


def latest_order_status(orders: DataFrame) -> DataFrame:
    """Each order's current row, thresholds flattened.  Idempotent on its own output."""
    flat = flatten_orders(orders) if "thresholds" in orders.columns else orders.select(*ORDER_COLUMNS)
    rank = F.struct(
        (-F.unix_micros("updated_ts")).alias("t"),
        (F.col("status") == "PENDING").alias("pending"),
        F.col("status").alias("status"),
    )
    current = flat.groupBy("order_id").agg(F.min_by(F.struct(*ORDER_COLUMNS), rank).alias("o"))
    return current.select("o.*")


def orders_by_status(orders: DataFrame, status: str = "PENDING", account_id: int | None = None,
                     symbol: str | None = None) -> DataFrame:
    """Orders whose current status is ``status`` (one of the five known, exact case)."""
    if status not in ORDER_STATUSES:
        raise ValueError(f"unknown order status {status!r}; use one of {ORDER_STATUSES}")
    cur = latest_order_status(orders).filter(F.col("status") == status)
    if account_id is not None:
        cur = cur.filter(F.col("account_id") == account_id)
    if symbol is not None:
        cur = cur.filter(F.col("symbol") == symbol)
    return cur.select("order_id", "account_id", "symbol", "kind", "status", "amount", "updated_ts")


def order_page(orders: DataFrame, status: str = "PENDING", page: int = 0, per_page: int = 20,
               kind: str = "CONDITIONAL") -> DataFrame:
    """One page of each account's orders in a status, newest first (ties by order id)."""
    if status not in ORDER_STATUSES:
        raise ValueError(f"unknown order status {status!r}")
    cur = latest_order_status(orders).filter((F.col("status") == status) & (F.col("kind") == kind))
    w = Window.partitionBy("account_id").orderBy(F.desc("created_ts"), F.asc("order_id"))
    lo, hi = page * per_page, (page + 1) * per_page
    x = cur.withColumn("position", F.row_number().over(w).cast("bigint"))
    return x.filter((F.col("position") > lo) & (F.col("position") <= hi)).select(
        "account_id", "position", "order_id", "created_ts")


def trades_by_status(trades: DataFrame, status: str = "OPEN", account_id: int | None = None,
                     symbol: str | None = None) -> DataFrame:
    if status not in TRADE_STATUSES:
        raise ValueError(f"unknown trade status {status!r}; use OPEN or CLOSED")
    x = trades.filter(F.col("status") == status)
    if account_id is not None:
        x = x.filter(F.col("account_id") == account_id)
    if symbol is not None:
        x = x.filter(F.col("symbol") == symbol)
    return x.select("trade_id", "account_id", "symbol", "status", "amount", "open_ts", "open_quote",
                    "close_ts", "close_quote")


def open_positions(trades: DataFrame) -> DataFrame:
    """Open trades summed per (account, product); avg_open_quote weighted by |amount|."""
    t = trades.filter(F.col("status") == "OPEN")
    g = t.groupBy("account_id", "symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("amount").alias("net_amount"),
        F.sum(F.abs("amount") * F.col("open_quote")).alias("_wq"),
        F.sum(F.abs("amount")).alias("_w"),
    )
    return g.select("account_id", "symbol", "n_trades", "net_amount",
                    F.try_divide(F.col("_wq"), F.when(F.col("_w") != 0, F.col("_w"))).alias("avg_open_quote"))


def account_lookup(accounts: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested id: found, leverage and opened_ts (null when not found)."""
    a = accounts.select("account_id", "leverage", "opened_ts", F.lit(True).alias("_found"))
    x = ids.select("account_id").distinct().join(a, on="account_id", how="left")
    return x.select("account_id", F.coalesce("_found", F.lit(False)).alias("found"), "leverage", "opened_ts")


def account_report(accounts: DataFrame, orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Per account: leverage, open trades and amount, pending and executed orders."""
    opened = trades.filter(F.col("status") == "OPEN").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_open_trades"), F.sum("amount").alias("open_amount"))
    cur = latest_order_status(orders.dropDuplicates()).groupBy("account_id").agg(
        F.count_if(F.col("status") == "PENDING").alias("n_pending"),
        F.count_if(F.col("status") == "EXECUTED").alias("n_executed"))
    x = accounts.select("account_id", "leverage").join(opened, "account_id", "left").join(cur, "account_id", "left")
    return x.select(
        "account_id", "leverage",
        F.coalesce("n_open_trades", F.lit(0).cast("bigint")).alias("n_open_trades"),
        F.coalesce("open_amount", F.lit(0.0)).alias("open_amount"),
        F.coalesce("n_pending", F.lit(0).cast("bigint")).alias("n_pending"),
        F.coalesce("n_executed", F.lit(0).cast("bigint")).alias("n_executed"),
    )


def lookup_by_id(requests: DataFrame, trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Trades and orders by account and id, a row for each distinct request (account_id, kind, id).

    ``kind`` is TRADE for a trade's id, ORDER for a market order and CONDITIONAL for a conditional one.  A record under another account is
    not found.  The order log is cut to the requested ids before current rows are picked, so a few requests cost little.
    """
    asked = requests.select("account_id", "kind", "id").distinct()
    wanted = asked.filter("kind != 'TRADE'").select(F.col("id").alias("order_id")).distinct()
    current = latest_order_status(orders.join(wanted, "order_id", "left_semi"))
    record = [F.col("symbol"), F.col("status"), F.col("amount"), F.lit(True).alias("_found")]
    kind = F.when(F.col("kind") == "MARKET", "ORDER").when(F.col("kind") == "CONDITIONAL", "CONDITIONAL")
    records = trades.select("account_id", F.lit("TRADE").alias("kind"), F.col("trade_id").alias("id"), *record).unionByName(
        current.select("account_id", kind.alias("kind"), F.col("order_id").alias("id"), *record))
    return asked.join(records, ["account_id", "kind", "id"], "left").select(
        "account_id", "kind", "id", F.coalesce("_found", F.lit(False)).alias("found"), "symbol", "status", "amount")


def requests_of_trades(trades: DataFrame) -> DataFrame:
    """Requests for every trade and for its order, whichever kind that is."""
    ids = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
                    for kind, column in (("TRADE", "trade_id"), ("ORDER", "order_id"), ("CONDITIONAL", "order_id"))))
    return trades.select("account_id", F.explode(ids).alias("r")).select("account_id", "r.kind", "r.id")


def account_profit(trades: DataFrame, latest: DataFrame) -> DataFrame:
    """Profit of every account with a trade: realised at the closing quote, and open at the ``latest`` one (symbol, quote).

    A trade earns ``amount * (quote / open_quote - 1)``; one without a usable amount or quote is counted in ``n_unpriced`` and earns nothing.
    """
    priced = trades.join(latest.select("symbol", F.col("quote").alias("_live")), "symbol", "left")
    opened = F.col("status") == "OPEN"
    q = F.when(opened, F.col("_live")).otherwise(F.col("close_quote"))
    usable = is_usable_price(q) & is_usable_price("open_quote") & F.col("amount").isNotNull() & ~F.isnan("amount")
    profit = F.when(usable, F.col("amount") * (q / F.col("open_quote") - 1)).otherwise(F.lit(0.0))
    return priced.groupBy("account_id").agg(
        F.count_if(opened).alias("n_open"), F.sum(F.when(opened, profit).otherwise(0.0)).alias("open_profit"),
        F.count_if(~opened).alias("n_closed"), F.sum(F.when(~opened, profit).otherwise(0.0)).alias("closed_profit"),
        F.count_if(~F.coalesce(usable, F.lit(False))).alias("n_unpriced"))


def requested_ids(ids: Sequence[int], spark) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "account_id bigint")

"""Conditional orders watched against the live quote stream.

Open price limits live in keyed streaming state, one entry for each product, and leave it when they fire.  Orders reach that
state as a stream of their own, so new ones may be added while the query runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.scalars import is_usable_price
from tidemark.operators.accounts import latest_order_status
from tidemark.session import ship_package

#: Messages, and orders, that are compared with each other at a time.
MESSAGES, ORDERS = 512, 8192
LIMIT_TYPES = {"LESS_THAN_EQUAL": True, "GREATER_THAN_EQUAL": False}
LIMITS = "symbol string, order_id bigint, account_id bigint, below boolean, level double, created_us bigint"
STATE = "id array<bigint>, account_id array<bigint>, below array<boolean>, value array<double>, us array<bigint>"
FIELDS = ["id", "account_id", "below", "value", "us"]


def open_limits(orders: DataFrame) -> DataFrame:
    """Price limits of the conditional orders that are pending by their current row; orders without a number or a known type have none."""
    current = latest_order_status(orders).filter("kind = 'CONDITIONAL' AND status = 'PENDING'")
    level = F.col("quote")
    return (current.filter(F.col("type").isin(*LIMIT_TYPES) & level.isNotNull() & ~F.isnan(level))
            .select("symbol", "order_id", "account_id", (F.col("type") == "LESS_THAN_EQUAL").alias("below"), level.alias("level"),
                    F.unix_micros("created_ts").alias("created_us")))


def first_matches(limits: dict[str, np.ndarray], quotes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each limit the first quote that meets it and is not older than it, or -1.

    A block of quotes is only compared with limits between its lowest and highest quote.
    """
    below, value, since = limits["below"], limits["value"], limits["us"]
    found = np.full(len(value), -1)
    for at in range(0, len(quotes), MESSAGES):
        q, t = quotes[at:at + MESSAGES], times[at:at + MESSAGES]
        near = np.flatnonzero((found < 0) & (since <= t.max()) & np.where(below, value >= q.min(), value <= q.max()))
        for k in range(0, len(near), ORDERS):
            part = near[k:k + ORDERS, None]
            met = (t >= since[part]) & np.where(below[part], q <= value[part], q >= value[part])
            hit = met.any(1)
            found[part[hit, 0]] = at + met[hit].argmax(1)
    return found


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    new = pd.concat(list(batches))
    limits = new[new["is_order"]]
    held = state.get if state.exists else ([], [], [], [], [])
    kinds = (np.int64, np.int64, bool, float, np.int64)
    limits = {f: np.r_[np.array(old, kind), limits[f].to_numpy(kind)] for f, old, kind in zip(FIELDS, held, kinds, strict=True)}
    messages = new[~new["is_order"]].sort_values("id")
    quotes, times, ids = (messages[f].to_numpy() for f in ("value", "us", "id"))
    at = first_matches(limits, quotes, times)
    fired = at >= 0
    state.update(tuple(limits[f][~fired].tolist() for f in FIELDS))
    at = at[fired]
    yield pd.DataFrame({"order_id": limits["id"][fired], "account_id": limits["account_id"][fired], "symbol": key[0],
                        "msg_id": ids[at], "quote": quotes[at], "us": times[at]})


def triggered_orders(messages: DataFrame, limits: DataFrame) -> DataFrame:
    """Each limit once, with the first message that meets it: its product's quote at or beyond the level, and not before the order.

    ``messages`` (msg_id, symbol, quote, ts) and ``limits`` (the columns of :data:`LIMITS`) are streams.  Messages are taken in the order of
    their ids within a micro-batch, and quotes that are not above zero are skipped.  A limit must be delivered once.
    """
    ship_package(messages.sparkSession)
    quotes = messages.filter(is_usable_price("quote")).select(
        "symbol", F.lit(False).alias("is_order"), F.col("msg_id").alias("id"), F.lit(0).cast("long").alias("account_id"),
        F.lit(False).alias("below"), F.col("quote").alias("value"), F.unix_micros("ts").alias("us"))
    orders = limits.select("symbol", F.lit(True).alias("is_order"), F.col("order_id").alias("id"), "account_id", "below",
                           F.col("level").alias("value"), F.col("created_us").alias("us"))
    fired = quotes.unionByName(orders).groupBy("symbol").applyInPandasWithState(
        _watch, "order_id bigint, account_id bigint, symbol string, msg_id bigint, quote double, us bigint", STATE, "append",
        GroupStateTimeout.NoTimeout)
    return fired.select("order_id", "account_id", "symbol", "msg_id", "quote", F.timestamp_micros("us").alias("ts"))

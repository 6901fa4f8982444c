"""Equal-weight portfolios over chosen products.

Prices are back-filled first and then forward-filled, so a price move that
spans a hole lands on the first calendar day after the earlier quote, and
products before their first or after their last quote are flat.  A period's
return is the sum of the products' simple returns over the number of
products whose return is non-zero (0 when none moved).

Only the moves are materialised: one event per pair of consecutive quotes
of a product, placed on the calendar day after the earlier quote.  No
product x calendar grid is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import quotes as Q


def portfolio_returns(quotes: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """(ts date, idx, ret) per calendar day; the first day copies the second."""
    good = Q.usable_quotes(quotes)
    if symbols is not None:
        good = good.filter(F.col("symbol").isin(list(symbols)))
    calendar = good.select("ts").distinct().select(
        "ts", (F.row_number().over(Window.orderBy("ts")) - 1).alias("idx"))
    indexed = Q.index_rows(good, calendar)
    w = Window.partitionBy("symbol").orderBy("idx")
    moves = indexed.select(
        (F.lag("idx").over(w) + 1).alias("idx"),
        (F.col("quote") / F.lag("quote").over(w) - 1).alias("r"),
    ).filter(F.col("idx").isNotNull())
    per_day = moves.groupBy("idx").agg(
        F.sum("r").alias("s"), F.count_if(F.col("r") != 0).alias("c"))
    days = calendar.join(per_day, on="idx", how="left")
    ret = F.when(F.col("c") > 0, F.col("s") / F.col("c")).otherwise(F.lit(0.0))
    order = Window.orderBy("idx")
    x = days.select("idx", F.to_date("ts").alias("ts"), ret.alias("_r"))
    return x.select("ts", "idx", F.when(F.col("idx") == 0, F.lead("_r").over(order)).otherwise(F.col("_r")).alias("ret"))


def portfolio_curve(quotes: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """ret and the compounded cum_ret from the second day; the first day copies the second."""
    r = portfolio_returns(quotes, symbols)
    order = Window.orderBy("idx")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.when(F.col("idx") > 0, F.lit(1.0) + F.col("ret"))).over(run) - 1
    x = r.select("ts", "idx", "ret", growth.alias("_c"))
    cum = F.when(F.col("idx") == 0, F.lead("_c").over(order)).otherwise(F.col("_c"))
    return x.select("ts", "ret", cum.alias("cum_ret"))

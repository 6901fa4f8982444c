"""Daily quote panels in long form: cleaning, calendars, alignment and returns.

A research panel is often held as a wide frame with one column per product.
Here it stays long, keyed by ``(symbol, ts)``.  Shifts follow
the *panel* calendar, not the product's own rows: a return at day t compares
with the calendar day before t, which may be a hole.  So every return is
computed on a grid that spans each product's life on the calendar.

A product's series has at most one row per calendar day, so windows
partitioned by symbol are bounded by the calendar length, whatever the
number of products.  The calendar itself (distinct days, at most 366 a year)
is the only table ordered without a partition key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions.scalars import is_usable_price, nan_to_null

KEY = ["symbol", "ts"]


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------

def clean_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, ts) present in ``quotes``; ``quote`` is null when missing.

    Missing means null, NaN or non-positive, or conflicting: two different
    values for one symbol and day.  Exact repeats count once.  A single
    partial aggregate (min and max per key) decides all of it.
    """
    g = quotes.groupBy("symbol", "ts").agg(F.min("quote").alias("lo"), F.max("quote").alias("hi"))
    good = (F.col("lo") == F.col("hi")) & is_usable_price("lo")
    return g.select("symbol", "ts", F.when(good, F.col("lo")).alias("quote"))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Only the (symbol, ts) rows with a usable quote."""
    return clean_quotes(quotes).filter(F.col("quote").isNotNull())


def distinct_rows(quotes: DataFrame) -> DataFrame:
    """Exact repeats once, then NaN quotes as null; other rows stay, conflicts too, and so does a null row beside a NaN one."""
    return quotes.select("symbol", "ts", "quote").dropDuplicates().withColumn("quote", nan_to_null("quote"))


def weekday_rows(quotes: DataFrame) -> DataFrame:
    """Rows stamped Monday to Friday in UTC, otherwise unchanged."""
    return quotes.filter(cal.is_weekday("ts"))


# --------------------------------------------------------------------------
# Calendars
# --------------------------------------------------------------------------

def day_calendar(clean: DataFrame, crop: bool = False) -> DataFrame:
    """Distinct days of ``clean`` rows with a dense index ``idx`` from 0.

    With ``crop``, only the days from the first to the last day holding a
    usable quote.  The calendar has one row per day, so ordering it without
    a partition key stays small.
    """
    days = clean.groupBy("ts").agg(F.max(F.col("quote").isNotNull().cast("int")).alias("_q"))
    if crop:
        # Both running maxima use a frame that ends at the current row; a frame
        # ending at unboundedFollowing would be recomputed for every row.
        before = F.max("_q").over(Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0))
        after = F.max("_q").over(Window.orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0))
        days = days.withColumn("_b", before).withColumn("_a", after).filter((F.col("_b") == 1) & (F.col("_a") == 1))
    return days.select("ts", (F.row_number().over(Window.orderBy("ts")) - 1).alias("idx"))


def index_rows(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the calendar index to each row (rows off the calendar drop)."""
    return rows.join(F.broadcast(calendar), on="ts", how="inner")


def span_grid(indexed: DataFrame, calendar: DataFrame, span_rows: DataFrame | None = None) -> DataFrame:
    """Every calendar day from each symbol's first to last row, with its quote or null.

    ``indexed`` has (symbol, ts, idx, quote); ``span_rows`` (default ``indexed``)
    decides each symbol's first and last day.
    """
    span_src = indexed if span_rows is None else span_rows
    spans = span_src.groupBy("symbol").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    grid = spans.select("symbol", F.explode(F.sequence("lo", "hi")).alias("idx"))
    grid = grid.join(F.broadcast(calendar), on="idx", how="inner")
    return grid.join(indexed.select("symbol", "idx", "quote"), on=["symbol", "idx"], how="left")


def _by_symbol(order: str = "idx") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def _running(order: str = "idx") -> Window:
    return _by_symbol(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def panel_grid(quotes: DataFrame, weekdays_only: bool = False) -> DataFrame:
    """(symbol, ts, idx, quote) on the calendar of days with any row, within each symbol's span."""
    rows = weekday_rows(quotes) if weekdays_only else quotes
    clean = clean_quotes(rows)
    calendar = day_calendar(clean)
    return span_grid(index_rows(clean, calendar), calendar)


# --------------------------------------------------------------------------
# Alignment
# --------------------------------------------------------------------------

def align_panel(quotes: DataFrame) -> DataFrame:
    """Every symbol on every calendar day (the union of all symbols' days), null in the holes."""
    clean = clean_quotes(quotes)
    calendar = day_calendar(clean)
    # Every symbol spans the whole calendar.  The last index reaches each
    # symbol through a window over the one-row-per-symbol table, not a join.
    spans = (
        index_rows(clean, calendar)
        .groupBy("symbol").agg(F.max("idx").alias("_hi"))
        .select("symbol", F.max("_hi").over(Window.partitionBy()).alias("hi"))
    )
    grid = spans.select("symbol", F.explode(F.sequence(F.lit(0), F.col("hi"))).alias("idx"))
    grid = grid.join(F.broadcast(calendar), on="idx")
    return grid.join(clean, on=["symbol", "ts"], how="left").select("symbol", "ts", "quote")


def filled_panel(panel: DataFrame) -> DataFrame:
    """Adds ``ffill`` (latest earlier quote) and ``bfill`` (next later quote) per symbol.

    The backward fill runs the same running window over a descending sort, as a
    frame that ends at unboundedFollowing would be recomputed for every row.
    """
    fwd = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("symbol").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0)
    return panel.select("symbol", "ts", "quote",
                        F.last("quote", ignorenulls=True).over(fwd).alias("ffill"),
                        F.last("quote", ignorenulls=True).over(back).alias("bfill"))


def common_dates(quotes: DataFrame, symbols: Sequence[str] | None = None, top: int = 3) -> DataFrame:
    """Days on which every chosen symbol has a usable quote, one row per chosen symbol.

    By default the ``top`` symbols with the most usable days are chosen
    (ties by symbol); that choice is a top-k, so it is small by construction.
    """
    good = usable_quotes(quotes)
    if symbols is None:
        chosen = (
            good.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("symbol")).limit(top).select("symbol")
        )
    else:
        chosen = good.sparkSession.createDataFrame([(s,) for s in sorted(set(symbols))], "symbol string")
    n_chosen = chosen.agg(F.count(F.lit(1)).alias("k"))
    picked = good.join(F.broadcast(chosen), on="symbol", how="left_semi")
    days = (
        picked.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(n_chosen), F.col("n") == F.col("k"))
        .select("ts")
    )
    return picked.join(days, on="ts", how="left_semi").select("symbol", "ts", "quote")


def last_n(quotes: DataFrame, n: int = 21) -> DataFrame:
    """Each symbol's last n and first n usable days (all of them when fewer)."""
    good = usable_quotes(quotes)
    w_desc = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    w_asc = Window.partitionBy("symbol").orderBy(F.asc("ts"))
    tail = good.withColumn("_r", F.row_number().over(w_desc)).filter(F.col("_r") <= n)
    head = good.withColumn("_r", F.row_number().over(w_asc)).filter(F.col("_r") <= n)
    return tail.select(F.lit("tail").alias("end"), "symbol", "ts", "quote").unionByName(
        head.select(F.lit("head").alias("end"), "symbol", "ts", "quote")
    )


# --------------------------------------------------------------------------
# Row filters
# --------------------------------------------------------------------------

def business_days(quotes: DataFrame) -> DataFrame:
    """Monday-to-Friday rows (UTC); everything else about the rows is kept."""
    return weekday_rows(quotes).select("symbol", "ts", "quote")


def time_range(quotes: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Rows with start <= ts <= end and a UTC date strictly before ``as_of``; absent bounds are open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(end).cast("timestamp"))
    if as_of is not None:
        cond = cond & (F.to_date("ts") < F.lit(as_of).cast("date"))
    return quotes.filter(cond)


TRAILING_RANGES = [("1D", 0, 1), ("1W", 0, 7), ("1M", 1, 0), ("3M", 3, 0), ("6M", 6, 0),
                   ("1Y", 12, 0), ("2Y", 24, 0), ("ALL", None, None)]


def trailing_range(quotes: DataFrame, as_of: str = "2024-03-15 00:00:00") -> DataFrame:
    """Rows in each standard range back from ``as_of`` (1D to 2Y and ALL), one row per (range, row)."""
    end = F.lit(as_of).cast("timestamp")
    ranges = []
    for name, months, days in TRAILING_RANGES:
        if months is None:
            lo = F.lit(None).cast("timestamp")
        elif months:
            lo = F.add_months(end, -months).cast("timestamp") + (end - F.date_trunc("day", end))
        else:
            lo = end - F.expr(f"INTERVAL {days} DAYS")
        ranges.append(F.struct(F.lit(name).alias("name"), lo.alias("lo")))
    x = quotes.filter(F.col("ts") <= end).select("*", F.explode(F.array(*ranges)).alias("_r"))
    x = x.filter(F.col("_r.lo").isNull() | (F.col("ts") >= F.col("_r.lo")))
    return x.select(F.col("_r.name").alias("range"), "symbol", "ts", "quote")


# --------------------------------------------------------------------------
# Returns on the aligned calendar
# --------------------------------------------------------------------------

def log_returns(grid: DataFrame) -> DataFrame:
    """ln q[t] - ln q[t-1] between consecutive calendar days; null over holes."""
    prev = F.lag("quote").over(_by_symbol())
    return grid.select("symbol", "ts", "idx", "quote", (F.log("quote") - F.log(prev)).alias("log_return"))


def filled_quote(grid: DataFrame) -> DataFrame:
    """Adds ``qf``: the latest quote at or before each day (none before the first)."""
    return grid.withColumn("qf", F.last("quote", ignorenulls=True).over(_running()))


def simple_returns(grid: DataFrame) -> DataFrame:
    """q[t] / q[t-1] - 1 with holes carrying the last quote; null on the span's first day."""
    f = filled_quote(grid)
    prev = F.lag("qf").over(_by_symbol())
    return f.select("symbol", "ts", "idx", "quote", (F.try_divide(F.col("qf"), prev) - 1).alias("simple_return"))


def cumulative_returns(grid: DataFrame, floor: float | None = -1.0) -> DataFrame:
    """Running sum of log returns (nulls as 0), and the same sum floored after summing."""
    r = log_returns(grid)
    cum = F.sum(F.coalesce("log_return", F.lit(0.0))).over(_running())
    out = r.select("symbol", "ts", cum.alias("cum"))
    floored = F.greatest(F.col("cum"), F.lit(floor)) if floor is not None else F.col("cum")
    return out.select("symbol", "ts", "cum", floored.alias("cum_floored"))


def compounded_returns(grid: DataFrame) -> DataFrame:
    """Running product of (1 + r) minus 1 over simple returns, skipping nulls; 0 before any r."""
    r = simple_returns(grid)
    prod = F.product(F.lit(1.0) + F.col("simple_return")).over(_running())
    return r.select("symbol", "ts", (F.coalesce(prod, F.lit(1.0)) - 1).alias("compounded"))


def shifted_returns(grid: DataFrame, periods: int = 1) -> DataFrame:
    """The log return beside the previous (``past``) and next (``future``) period's return."""
    r = log_returns(grid)
    w = _by_symbol()
    return r.select(
        "symbol", "ts", F.col("log_return").alias("ret"),
        F.lag("log_return", periods).over(w).alias("past"),
        F.lead("log_return", periods).over(w).alias("future"),
    )


def rolling_volatility(quotes: DataFrame, window: int = 21) -> DataFrame:
    """Sample deviation of the last ``window`` simple returns on each symbol's own days.

    A missing quote takes the latest earlier one; null unless all returns in
    the window exist.  Not annualised.
    """
    clean = clean_quotes(quotes)
    w = Window.partitionBy("symbol").orderBy("ts")
    f = clean.withColumn("qf", F.last("quote", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    r = f.withColumn("r", F.try_divide(F.col("qf"), F.lag("qf").over(w)) - 1)
    frame = w.rowsBetween(-(window - 1), 0)
    vol = F.when(F.count("r").over(frame) == window, F.stddev_samp("r").over(frame))
    return r.select("symbol", "ts", vol.alias("vol21"))


def total_returns(quotes: DataFrame) -> DataFrame:
    """Whole-history return of each symbol four ways, over its usable days."""
    good = usable_quotes(quotes)
    w = Window.partitionBy("symbol").orderBy("ts")
    x = good.withColumn("prev", F.lag("quote").over(w))
    agg = x.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("quote", "ts").alias("first"),
        F.max_by("quote", "ts").alias("last"),
        F.sum(F.log("quote") - F.log("prev")).alias("log_sum"),
        F.product(F.col("quote") / F.col("prev")).alias("growth"),
    )
    log_sum = F.coalesce("log_sum", F.lit(0.0))
    return agg.select(
        "symbol", "n",
        (F.col("last") / F.col("first") - 1).alias("ratio_return"),
        log_sum.alias("log_sum"),
        (F.exp(log_sum) - 1).alias("log_as_simple"),
        (F.coalesce("growth", F.lit(1.0)) - 1).alias("compounded"),
    )


# --------------------------------------------------------------------------
# Resampling
# --------------------------------------------------------------------------

def period_label(rule: str, day: str | Column) -> Column:
    if rule == "W":
        return cal.week_ending_friday(day)
    if rule == "M":
        return cal.month_end(day)
    raise ValueError(f"unknown rule {rule!r}")


def resample_last(quotes: DataFrame, rules: Sequence[str] = ("W", "M")) -> DataFrame:
    """Last usable quote per week (Saturday to Friday, labelled Friday) or month (labelled by its end).

    Each symbol gets every period from its first to its last period with a
    usable quote; empty periods are null.
    """
    good = usable_quotes(quotes)
    out = None
    for rule in rules:
        p = good.select("symbol", "ts", "quote", period_label(rule, "ts").alias("period"))
        last = p.groupBy("symbol", "period").agg(F.max_by("quote", "ts").alias("quote"))
        spans = last.groupBy("symbol").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
        if rule == "W":
            seq = F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))
            grid = spans.select("symbol", F.explode(seq).alias("period"))
        else:
            seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
            grid = spans.select("symbol", F.explode(seq).alias("m")).select("symbol", F.last_day("m").alias("period"))
        x = grid.join(last, on=["symbol", "period"], how="left").select(
            "symbol", F.lit(rule).alias("rule"), F.col("period").alias("ts"), "quote"
        )
        out = x if out is None else out.unionByName(x)
    return out


def monthly_quotes(good: DataFrame) -> DataFrame:
    """(symbol, period=month end, midx, q): the last usable quote of each month."""
    p = good.select("symbol", "ts", "quote", cal.month_end("ts").alias("period"))
    m = p.groupBy("symbol", "period").agg(F.max_by("quote", "ts").alias("q"))
    return m.withColumn("midx", cal.month_index("period"))


def momentum_factor(quotes: DataFrame, lookbacks: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """ln q[t] - ln q[t-k] on the monthly calendar, per symbol from its first to last month with a quote."""
    m = monthly_quotes(usable_quotes(quotes))
    spans = m.groupBy("symbol").agg(F.min("midx").alias("lo"), F.max("midx").alias("hi"))
    grid = spans.select(
        "symbol",
        F.explode(F.sequence("lo", "hi")).alias("midx"),
    ).select("symbol", "midx", F.explode(F.array(*[F.lit(k) for k in lookbacks])).alias("k"))
    now = m.select("symbol", "midx", F.col("q").alias("q_now"))
    back = m.select("symbol", F.col("midx").alias("midx_back"), F.col("q").alias("q_back"))
    x = grid.join(now, on=["symbol", "midx"], how="left").withColumn("midx_back", F.col("midx") - F.col("k"))
    x = x.join(back, on=["symbol", "midx_back"], how="left")
    period = F.last_day(F.make_date((F.col("midx") / 12).cast("int"), (F.col("midx") % 12 + 1).cast("int"), F.lit(1)))
    return x.select(
        "symbol", F.col("k").cast("int").alias("k"), period.alias("ts"),
        (F.log("q_now") - F.log("q_back")).alias("factor"),
    )


def quote_candles(quotes: DataFrame) -> DataFrame:
    """Weekly (ISO week, labelled Monday) and monthly (labelled first day) candles of usable quotes."""
    good = usable_quotes(quotes).withColumn("day", F.to_date("ts"))
    labels = F.array(
        F.struct(F.lit("1w").alias("resolution"), cal.iso_week_monday("day").alias("period")),
        F.struct(F.lit("1mn").alias("resolution"), cal.month_start("day").alias("period")),
    )
    x = good.select("symbol", "ts", "quote", F.explode(labels).alias("r"))
    return x.groupBy("symbol", F.col("r.resolution").alias("resolution"), F.col("r.period").alias("ts")).agg(
        F.min_by("quote", "ts").alias("open"),
        F.max("quote").alias("high"),
        F.min("quote").alias("low"),
        F.max_by("quote", "ts").alias("close"),
        F.count(F.lit(1)).alias("n"),
    )


#: Candle widths in minutes.
INTRADAY = {"1m": 1, "5m": 5, "15m": 15, "30m": 30, "1h": 60, "4h": 240, "1d": 1440}


def intraday_candles(messages: DataFrame, widths: Mapping[str, int] = INTRADAY) -> DataFrame:
    """Candles of live quotes (msg_id, symbol, quote, ts), aligned to midnight UTC and labelled by their start.

    Null, NaN, infinite and non-positive quotes are skipped; of several messages for one symbol and time the first
    to arrive counts.  Quotes are gathered by minute, and all candles are made of those minutes.
    """
    good = messages.filter((F.col("quote") > 0) & (F.col("quote") < float("inf")))
    once = good.groupBy("symbol", "ts").agg(F.min_by("quote", "msg_id").alias("quote"))
    minutes = once.groupBy("symbol", cal.bucket_start("ts", 60_000_000).alias("minute")).agg(
        F.min_by("quote", "ts").alias("open"), F.max("quote").alias("high"), F.min("quote").alias("low"),
        F.max_by("quote", "ts").alias("close"), F.count(F.lit(1)).alias("n"))
    starts = F.array(*(F.struct(F.lit(w).alias("resolution"), cal.bucket_start("minute", 60_000_000 * k).alias("ts"))
                       for w, k in widths.items()))
    return minutes.withColumn("c", F.explode(starts)).groupBy("symbol", "c.resolution", "c.ts").agg(
        F.min_by("open", "minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close"), F.sum("n").alias("n"))

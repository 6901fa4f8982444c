"""Correlations of many series: between all pairs of products, and between attributes and later returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import calendars as cal
from tidemark.functions.scalars import from_epoch_ms, nan_to_null
from tidemark.operators.quotes import log_returns, panel_grid, usable_quotes
from tidemark.session import ship_package, stage
from tidemark.sources.payloads import SCORE_NAMES

#: Series in a block; two blocks are multiplied in one task.
BLOCK = 256
PAIRS = "a string, b string, n_days bigint, correlation double"


def _matrix(block: pd.DataFrame, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Values by series and day, 0 where missing, and which of them exist."""
    values, known = np.zeros((len(block), days)), np.zeros((len(block), days))
    for row, (at, value) in enumerate(zip(block["days"], block["values"], strict=True)):
        values[row, at], known[row, at] = value, 1.0
    return values, known


def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared entries, and Pearson's correlation over them, of each row of ``x`` with each row of ``y``; NaN if a side is constant.

    Matrix products of values and masks give all sums at once.  Where they leave hardly any variance, the entries themselves are
    looked at, since rounding would hide that they are equal.
    """
    a, b = (v - has * (v.sum(1) / np.maximum(has.sum(1), 1))[:, None] for v, has in ((x, has_x), (y, has_y)))
    n = has_x @ has_y.T
    shared = np.maximum(n, 1)
    sum_a, sum_b = a @ has_y.T, has_x @ b.T
    square_a, square_b = (a * a) @ has_y.T, has_x @ (b * b).T
    spread_a, spread_b = square_a - sum_a**2 / shared, square_b - sum_b**2 / shared
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.clip((a @ b.T - sum_a * sum_b / shared) / np.sqrt(spread_a * spread_b), -1, 1)
    for i, j in zip(*np.nonzero((spread_a <= 1e-9 * square_a) | (spread_b <= 1e-9 * square_b)), strict=True):
        both = (has_x[i] > 0) & (has_y[j] > 0)
        one, two = x[i, both], y[j, both]
        constant = len(one) == 0 or np.ptp(one) == 0 or np.ptp(two) == 0
        out[i, j] = np.nan if constant else np.corrcoef(one, two)[0, 1]
    return n.astype(np.int64), out


def pairwise(series: DataFrame, min_days: int = 1, block: int = BLOCK) -> DataFrame:
    """(a, b, n_days, correlation) for each pair of names a < b that share at least ``min_days`` days.

    ``series`` has (name, day, value), ``day`` being a small number from 0 and at most one value for each name and day.  Series are dealt into
    blocks of about ``block``, and each pair of blocks is one matrix product in one task; so a series is sent once for every
    block, not once for every partner, and days are never joined.
    """
    ship_package(series.sparkSession)
    lines = stage(series.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("line"))
                  .select("name", F.col("line.day").alias("days"), F.col("line.value").alias("values")), "series")
    count, days = lines.agg(F.count(F.lit(1)), F.coalesce(F.max(F.array_max("days")), F.lit(-1)) + 1).first()
    blocks = max(1, -(-count // block))
    own = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = lines.withColumn("own", own).select("*", F.explode(others).alias("other")).select(
        "name", "days", "values", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        first, second = int(group["first"].iloc[0]), int(group["second"].iloc[0])
        left, right = group[group["own"] == first], group[group["own"] == second]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "n_days": [], "correlation": []})
        n, found = correlations(*_matrix(left, days), *_matrix(right, days))
        one, two = left["name"].to_numpy(object), right["name"].to_numpy(object)
        keep = n >= min_days
        if first == second:
            keep &= np.triu(np.ones_like(keep), 1)
        i, j = np.nonzero(keep)
        swap = one[i] > two[j]
        return pd.DataFrame({"a": np.where(swap, two[j], one[i]), "b": np.where(swap, one[i], two[j]), "n_days": n[i, j],
                             "correlation": pd.array(found[i, j], "Float64")})

    pairs = dealt.groupBy("first", "second").applyInPandas(multiply, PAIRS)
    return pairs.withColumn("correlation", nan_to_null("correlation"))


def pair_correlations(quotes: DataFrame, min_days: int = 60) -> DataFrame:
    """Correlation of daily log returns for every pair of products with at least ``min_days`` shared days.

    Returns compare consecutive weekdays of the panel; a product that never moved on the shared days has no correlation.
    """
    returns = log_returns(panel_grid(quotes, weekdays_only=True)).filter("log_return IS NOT NULL")
    pairs = pairwise(returns.select(F.col("symbol").alias("name"), F.col("idx").alias("day"), F.col("log_return").alias("value")), min_days)
    return pairs.select(F.col("a").alias("symbol_a"), F.col("b").alias("symbol_b"), "n_days", "correlation")


def weekly_scores(scores: DataFrame) -> DataFrame:
    """(symbol, week, attribute, score): the latest snapshot of each week, which ends on Friday; none if different ones share that time."""
    rows = scores.select("symbol", "eod_ms", "dp", "scores", "fcal_ms", "lcal_ms").distinct()
    rows = rows.withColumn("week", cal.week_ending_friday(from_epoch_ms("eod_ms")))
    once = rows.groupBy("symbol", "week", "eod_ms").agg(F.count(F.lit(1)).alias("n"), F.first("dp").alias("dp"), F.first("scores").alias("scores"))
    last = once.groupBy("symbol", "week").agg(F.max_by(F.struct("n", "dp", "scores"), "eod_ms").alias("s")).filter("s.n = 1")
    named = [F.struct(F.lit("Dp").alias("attribute"), F.col("s.dp").alias("score"))] + [
        F.struct(F.lit(name).alias("attribute"), F.try_element_at("s.scores", F.lit(k)).alias("score")) for k, name in enumerate(SCORE_NAMES, 1)]
    return (last.select("symbol", "week", F.explode(F.array(*named)).alias("a")).select("symbol", "week", "a.attribute", "a.score")
            .filter(F.col("score").isNotNull() & ~F.isnan("score")))


def next_week_returns(quotes: DataFrame) -> DataFrame:
    """(symbol, week, ret): log return from a week's last usable quote to the next week's."""
    last = usable_quotes(quotes).groupBy("symbol", cal.week_ending_friday("ts").alias("week")).agg(F.max_by("quote", "ts").alias("q"))
    after = last.select("symbol", F.date_sub("week", 7).alias("week"), F.col("q").alias("q_next"))
    return last.join(after, ["symbol", "week"]).select("symbol", "week", (F.log("q_next") - F.log("q")).alias("ret"))


def score_return_study(scores: DataFrame, quotes: DataFrame, least: int = 3) -> DataFrame:
    """Per attribute and week, the correlation across products of its score with the next week's return.

    ``correlation`` is null for fewer than ``least`` products or where all scores or all returns are equal.
    """
    both = weekly_scores(scores).join(next_week_returns(quotes), ["symbol", "week"])
    varied = (F.min("score") < F.max("score")) & (F.min("ret") < F.max("ret")) & (F.count(F.lit(1)) >= least)
    return both.groupBy("attribute", F.col("week").alias("ts")).agg(
        F.count(F.lit(1)).alias("n"), F.when(varied, F.try_divide(
            F.covar_pop("score", "ret"), F.stddev_pop("score") * F.stddev_pop("ret"))).alias("correlation"))

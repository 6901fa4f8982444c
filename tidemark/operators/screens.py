"""Product universe listings and metric screens.

A screen is a list of range rules ``(metric, min, max, period)``.  A product
passes a rule when some metric row with that metric and period holds a
non-null, non-NaN value inside the inclusive bounds; a missing metric fails.
A product passes a screen when it passes every rule.

Rules are a small parameter table, so they are broadcast and joined to the
metric table on (metric, period); the range test is a filter on that
equi-join, and a grouped count of matched rules decides membership.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import code_suffix, code_ticker, compose_code, from_epoch_ms
from tidemark.operators.quotes import distinct_rows

Rule = tuple  # (metric, min, max) or (metric, min, max, period)

RETURN_DRAWDOWN = [("drawdown", -10.0, 0.0, "6m"), ("return", 5.0, 100.0, "1m")]

# The seven named screens of the screen dashboard; rules without a period
# use 'actual'.
NAMED_SCREENS: dict[str, list[Rule]] = {
    "return_drawdown": RETURN_DRAWDOWN,
    "ds_75": [("d-score", 75, 100, "actual")],
    "pf_9_5": [("Pf", 9.5, 10, "actual")],
    "rp_9_5": [("R+", 9.5, 10, "actual")],
    "os_9_5": [("Os", 9.5, 10, "actual")],
    "low_sc": [("Sc", 0, 2.99)] + [(m, 7.01, 10) for m in ("Os", "Cs", "Pf", "R-", "Ex", "Rs", "Mc")],
    "mid_sc": [("Sc", 4.01, 5.99), ("La", 9.01, 10), ("Pf", 9.01, 10)] + [(m, 7.01, 10) for m in ("Ex", "Rs", "Mc")],
}

# The periods a screen rule can name.
PERIODS = ("2y", "12m", "6m", "3m", "1m", "actual")


def rules_table(spark: SparkSession, screens: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """(screen, rule_id, metric, period, lo, hi, n_rules) for the given screens."""
    rows = []
    for name, rules in screens.items():
        for i, rule in enumerate(rules):
            metric, lo, hi = rule[0], float(rule[1]), float(rule[2])
            period = rule[3] if len(rule) > 3 else "actual"
            if period not in PERIODS:
                raise ValueError(f"unknown period {period!r} in screen {name!r}; use one of {PERIODS}")
            rows.append((name, i, metric, period, lo, hi, len(rules)))
    return spark.createDataFrame(
        rows, "screen string, rule_id int, metric string, period string, lo double, hi double, n_rules int")


def screen_members(metrics: DataFrame, screens: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """(screen, symbol) for every product passing every rule of a screen."""
    rules = rules_table(metrics.sparkSession, screens)
    m = metrics.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    hit = m.join(F.broadcast(rules), on=["metric", "period"], how="inner").filter(
        (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    passed = hit.groupBy("screen", "symbol", "n_rules").agg(F.countDistinct("rule_id").alias("n_hit"))
    return passed.filter(F.col("n_hit") == F.col("n_rules")).select("screen", "symbol")


def screen(metrics: DataFrame, rules: Sequence[Rule] = RETURN_DRAWDOWN) -> DataFrame:
    """Products passing all rules of one screen."""
    return screen_members(metrics, {"screen": rules}).select("symbol")


def member_counts(members: DataFrame) -> DataFrame:
    """(screen, symbol, n_members); screens without members give no rows."""
    w = Window.partitionBy("screen")
    return members.select("screen", "symbol", F.count(F.lit(1)).over(w).alias("n_members"))


def screen_sizes(members: DataFrame) -> DataFrame:
    """Member count per screen."""
    return members.groupBy("screen").agg(F.count(F.lit(1)).alias("n_members"))


def screens_union(members: DataFrame) -> DataFrame:
    """Distinct products passing any screen."""
    return members.select("symbol").distinct()


def screen_quotes(members: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quote history of each screen's members: exact repeats once, NaN as null."""
    return members.join(distinct_rows(quotes), on="symbol", how="inner").select("screen", "symbol", "ts", "quote")


def ranked_page(metrics: DataFrame, metric: str = "return", period: str = "12m", order: str = "DESC",
                page: int = 0, per_page: int = 50) -> DataFrame:
    """One page of products ranked by a metric, positions 1-based over all products.

    A product with several values counts once with its largest.  The page is
    cut with ``offset``/``limit`` on the sorted table (a top-k), then
    numbered inside the page.
    """
    if order.upper() not in ("ASC", "DESC"):
        raise ValueError("order must be ASC or DESC")
    m = metrics.filter((F.col("metric") == metric) & (F.col("period") == period)
                       & F.col("value").isNotNull() & ~F.isnan("value"))
    best = m.groupBy("symbol").agg(F.max("value").alias("value"))
    key = F.desc("value") if order.upper() == "DESC" else F.asc("value")
    start = page * per_page
    cut = best.orderBy(key, F.asc("symbol")).offset(start).limit(per_page) if start else \
        best.orderBy(key, F.asc("symbol")).limit(per_page)
    w = Window.orderBy(key, F.asc("symbol"))
    return cut.select((F.row_number().over(w) + F.lit(start)).cast("bigint").alias("position"), "symbol", "value")


# --------------------------------------------------------------------------
# Universe
# --------------------------------------------------------------------------

def universe(pages: DataFrame) -> DataFrame:
    """One row per productName from paged listings; a repeated name keeps the largest page_id."""
    recs = pages.select("page_id", F.explode("content").alias("c"))
    latest = recs.groupBy(F.col("c.productName").alias("symbol")).agg(
        F.max_by("c", "page_id").alias("c"))
    return latest.filter(F.col("symbol").isNotNull()).select(
        "symbol",
        F.col("c.status").alias("status"),
        from_epoch_ms("c.migrationDate").alias("migration_ts"),
        from_epoch_ms("c.validationDate").alias("validation_ts"),
    )


STATUS_FILTERS = ("ACTIVE", "DELETED", "ALL")


def universe_by_status(products: DataFrame, filters: Sequence[str] = STATUS_FILTERS) -> DataFrame:
    """(filter, symbol, status): ACTIVE, DELETED or ALL products; status compared exactly."""
    out = None
    for f in filters:
        x = products if f == "ALL" else products.filter(F.col("status") == f)
        x = x.select(F.lit(f).alias("filter"), "symbol", "status")
        out = x if out is None else out.unionByName(x)
    return out


def universe_counts(products: DataFrame) -> DataFrame:
    """Products per status, plus a null-status row with the total (a rollup)."""
    return products.rollup("status").agg(F.count(F.lit(1)).alias("n_products"))


def search_symbols(products: DataFrame, text: str = "AB", names: Sequence[str] = ()) -> DataFrame:
    """Products whose name contains ``text`` (case-sensitive) or equals one of ``names``."""
    cond = F.col("symbol").contains(text)
    if names:
        cond = cond | F.col("symbol").isin(list(names))
    return products.filter(cond).select("symbol", "status")


def split_symbol(products: DataFrame, suffix: str = "4.20") -> DataFrame:
    """Compose ``TICKER.suffix`` codes and split them back into ticker and suffix."""
    x = products.select("symbol", compose_code("symbol", suffix).alias("code"))
    return x.select("symbol", "code", code_ticker("code").alias("ticker"), code_suffix("code").alias("suffix"))


def screen_intersect(members: DataFrame, products: DataFrame) -> DataFrame:
    """Screened products whose name is listed in the universe (any status)."""
    return members.select("symbol").distinct().join(products.select("symbol"), on="symbol", how="left_semi")

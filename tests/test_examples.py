"""Small hand-built inputs with known answers, including odd rows."""

import math
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.functions import calendars as cal
from tidemark.functions.scalars import mid_price, safe_divide
from tidemark.operators import accounts as A
from tidemark.operators import portfolio as P
from tidemark.operators import quotes as Q
from tidemark.operators import screens as S
from tidemark.sources import feeds

TICKS = "symbol string, side string, ts timestamp, price double, size double, source_file string, line_no long"
QUOTES = "symbol string, ts timestamp, quote double"


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def day(d):
    return utc(2021, 5, d)


def test_mid_rounds_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(1.10001, 1.10002), (1.23455, 1.23455), (0.000015, 0.000015)], "b double, a double")
    got = [r[0] for r in df.select(mid_price("b", "a")).collect()]
    want = [float(np.round((a + b) / 2, 5)) for b, a in [(1.10001, 1.10002), (1.23455, 1.23455), (0.000015, 0.000015)]]
    assert got == want


def test_returns_over_holes(spark):
    rows = [("A", day(1), 100.0), ("A", day(2), None), ("A", day(3), 110.0), ("A", day(4), None),
            ("B", day(1), 1.0), ("B", day(2), 1.0), ("B", day(3), 1.0), ("B", day(4), 1.0)]
    grid = Q.panel_grid(spark.createDataFrame(rows, QUOTES))
    simple = {r.ts.day: r.simple_return for r in Q.simple_returns(grid).filter("symbol = 'A'").collect()}
    assert simple[1] is None and simple[2] == 0 and simple[3] == pytest.approx(0.1) and simple[4] == 0
    logs = [r.log_return for r in Q.log_returns(grid).filter("symbol = 'A'").collect()]
    assert logs == [None, None, None, None]


def test_floor_applies_after_summing(spark):
    q = [100.0]
    for r in (-0.7, -0.6, 0.5):
        q.append(q[-1] * math.exp(r))
    rows = [("A", day(i + 1), v) for i, v in enumerate(q)]
    got = Q.cumulative_returns(Q.panel_grid(spark.createDataFrame(rows, QUOTES))).orderBy("ts").collect()
    assert [round(r.cum_floored, 9) for r in got] == [0.0, -0.7, -1.0, -0.8]


def test_conflicting_and_bad_quotes_are_missing(spark):
    rows = [("A", day(1), 100.0), ("A", day(1), 100.0), ("A", day(2), 101.0), ("A", day(2), 102.0),
            ("A", day(3), float("nan")), ("A", day(4), -1.0), ("A", day(5), None), ("A", day(5), 99.0)]
    got = {r.ts.day: r.quote for r in Q.clean_quotes(spark.createDataFrame(rows, QUOTES)).collect()}
    assert got == {1: 100.0, 2: None, 3: None, 4: None, 5: 99.0}


def test_portfolio_example(spark):
    rows = [("A", day(1), 100.0), ("A", day(2), 110.0), ("A", day(3), 121.0), ("A", day(4), 121.0),
            ("A", day(5), 121.0), ("B", day(2), 50.0), ("B", day(3), 60.0), ("B", day(4), 57.0)]
    got = P.portfolio_curve(spark.createDataFrame(rows, QUOTES)).orderBy("ts").collect()
    assert [round(r.ret, 10) for r in got] == [0.10, 0.10, 0.15, -0.05, 0.0]
    assert [round(r.cum_ret, 10) for r in got] == [0.10, 0.10, 0.265, 0.20175, 0.20175]


def test_calendar_edges(spark):
    df = spark.createDataFrame([(utc(2021, 5, 21, 22, 59),), (utc(2021, 5, 23, 21, 0),),
                                (utc(2021, 5, 21, 23, 0),), (utc(2021, 5, 23, 20, 59),)], "ts timestamp")
    assert [r[0] for r in df.select(cal.is_open_fx_hour("ts")).collect()] == [True, True, False, False]
    s = spark.createDataFrame([(utc(2021, 5, 24, 21, 59, 59),)], "ts timestamp")
    start = s.select((cal.session_date("ts").cast("timestamp") - F.expr("INTERVAL 2 HOURS")).alias("x")).first().x
    assert start.replace(tzinfo=None) == datetime(2021, 5, 23, 22, 0)
    d = spark.createDataFrame([(date(2021, 5, 21),), (date(2021, 5, 22),)], "d date")
    assert [r[0] for r in d.select(cal.week_ending_friday("d")).collect()] == [date(2021, 5, 21), date(2021, 5, 28)]


def test_list_lines(spark):
    rows = [("S", "AVG_LEVERAGE", 1, "1621850400000,3,[0.5,0.7]"),
            ("S", "AVG_LEVERAGE", 2, "   "),
            ("S", "AVG_LEVERAGE", 3, "1621936800000,nan,[]"),
            ("S", "AVG_LEVERAGE", 4, "x,1,[1.0]"),
            ("S", "AVG_LEVERAGE", 5, "1622023200000,2"),
            ("S", "AVG_LEVERAGE", 1, "1621850400000,3,[0.5,0.7]")]  # a copy of line 1
    lines = spark.createDataFrame(rows, "symbol string, feed string, line_no long, line string")
    lev = feeds.parse_feed(lines, "AVG_LEVERAGE")
    got = {r.line_no: (r.periods, r.list) for r in lev.collect()}
    assert got == {1: (3, [0.5, 0.7]), 3: (None, []), 5: (2, None)}
    q = feeds.parse_quality(lines).first()
    assert (q.n_lines, q.n_blank, q.n_rows, q.n_incomplete) == (5, 1, 3, 2)


def test_order_fields_with_bad_numbers(spark):
    rows = [("S", "ORDER_DIVERGENCE", 1, "1689188743724,ZOLD,68655.27,48.8,N/A"),
            ("S", "ORDER_DIVERGENCE", 2, "1689188743725,nan,1.2.3,-,0.5"),
            ("S", "ORDER_DIVERGENCE", 3, "1689188743726,EURUSD,10,1")]
    lines = spark.createDataFrame(rows, "symbol string, feed string, line_no long, line string")
    got = {r.line_no: tuple(r)[3:] for r in feeds.parse_feed(lines, "ORDER_DIVERGENCE").collect()}
    assert got == {1: ("ZOLD", 68655.27, 48.8, None), 2: (None, None, None, 0.5), 3: ("EURUSD", 10.0, 1.0, None)}


def test_order_state_and_statuses(spark):
    schema = ("order_id long, account_id long, symbol string, kind string, side string, type string, amount double, "
              "quote double, thresholds struct<quote_stop_loss double, quote_take_profit double>, "
              "created_ts timestamp, status string, updated_ts timestamp")
    t0, t1 = utc(2023, 1, 1), utc(2023, 1, 2)
    rows = [(1, 7, "P", "CONDITIONAL", "BUY", "LESS_THAN_EQUAL", 10.0, 5.0, (4.0, None), t0, "PENDING", t0),
            (1, 7, "P", "CONDITIONAL", "BUY", "LESS_THAN_EQUAL", 10.0, 5.0, (4.0, None), t0, "PENDING", t1),
            (1, 7, "P", "CONDITIONAL", "BUY", "LESS_THAN_EQUAL", 10.0, 5.0, (4.0, None), t0, "EXECUTED", t1),
            (2, 7, "P", "MARKET", "SELL", None, 3.0, None, None, t0, "PENDING", t0)]
    orders = spark.createDataFrame(rows, schema)
    cur = {r.order_id: (r.status, r.stop_loss, r.take_profit) for r in A.latest_order_status(orders).collect()}
    assert cur == {1: ("EXECUTED", 4.0, None), 2: ("PENDING", None, None)}
    twice = A.latest_order_status(A.latest_order_status(orders))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, A.latest_order_status(orders).collect()))
    with pytest.raises(ValueError):
        A.orders_by_status(orders, "pending")
    assert [r.order_id for r in A.orders_by_status(orders, "PENDING").collect()] == [2]


def test_screen_bounds_are_inclusive_and_missing_metric_fails(spark):
    rows = [("A", "drawdown", "6m", 0.0), ("A", "return", "1m", 5.0),
            ("B", "drawdown", "6m", -5.0),
            ("C", "drawdown", "6m", float("nan")), ("C", "return", "1m", 50.0),
            ("D", "drawdown", "6m", -11.0), ("D", "drawdown", "6m", -3.0), ("D", "return", "1m", 100.0)]
    m = spark.createDataFrame(rows, "symbol string, metric string, period string, value double")
    assert sorted(r.symbol for r in S.screen(m).collect()) == ["A", "D"]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0), (None, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [0.0, 0.5, None]


def test_a_null_quote_stays_beside_a_nan_quote(spark):
    quotes = spark.createDataFrame([("A", None), ("A", float("nan")), ("A", float("nan")), ("A", 1.0), ("A", 1.0)], "symbol string, quote double").withColumn("ts", F.lit("2024-01-01").cast("timestamp"))
    assert sorted(str(r["quote"]) for r in Q.distinct_rows(quotes).collect()) == ["1.0", "None", "None"]

"""User functions over quote series, batches with differing columns, and returns beside volatility."""

import datetime as dt

import pytest

from tidemark.operators import indicators as ind
from tidemark.operators import momentum as M
from tidemark.operators.batches import union_batches

DAY = dt.datetime(2024, 1, 1)


def test_a_function_sees_whole_series_and_trailing_windows(spark):
    closes = {"AAAA": [10.0, 8.0, 12.0, 9.0, 3.0], "BBBB": [1.0, 2.0]}
    rows = [(s, DAY + dt.timedelta(days=i), c) for s, x in closes.items() for i, c in enumerate(x)]
    s = spark.createDataFrame(rows[::-1], "symbol string, ts timestamp, c double")
    for fn in (ind.deepest_fall, lambda x: x[-1] - x[0]):
        got = {(r["symbol"], r["ts"]): (r["window_value"], r["series_value"]) for r in ind.trailing_values(s, fn, 3).collect()}
        assert got == {(name, DAY + dt.timedelta(days=i)): (fn(x[i - 2:i + 1]) if i > 1 else None, fn(x))
                       for name, x in closes.items() for i in range(len(x))}
    assert ind.deepest_fall([1.0, 2.0]) == 0 and ind.deepest_fall([4.0, 1.0, 8.0]) == 0.75
    assert ind.trailing_values(s.limit(0)).count() == 0


def test_batches_are_combined_by_column_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2.0, 2)], "a string, b double, k int")
    none = spark.createDataFrame([], "k int")
    assert sorted(map(tuple, union_batches([a, b]).select("k", "a", "b").collect()), key=str) == [(1, "x", None), (1, "x", None), (2, "y", 2.0)]
    assert union_batches([b, a], "shared").columns == ["a", "k"]
    assert sorted(r["k"] for r in union_batches([a, b, none], "shared").collect()) == [1, 1, 2]
    with pytest.raises(ValueError):
        union_batches([a], "some")


def test_returns_meet_the_last_volatility_of_their_period(spark):
    d = dt.date
    vol = spark.createDataFrame([(d(2024, 1, 30), 1.0), (d(2024, 1, 31), 2.0), (d(2024, 2, 1), None), (d(2024, 2, 3), 9.0)], "day date, vol_portfolio double")
    curves = spark.createDataFrame([("D", d(2024, 1, 30), 0.1), ("D", d(2024, 2, 1), 0.1), ("D", d(2024, 1, 31), 0.0),
                                    ("W", d(2024, 2, 2), 0.2), ("M", d(2024, 1, 31), 0.3)], "timeframe string, ts date, ret double")
    assert set(map(tuple, M.align_with_volatility(curves, vol).collect())) == {
        ("D", d(2024, 1, 30), 0.1, 1.0), ("W", d(2024, 2, 2), 0.2, 2.0), ("M", d(2024, 1, 31), 0.3, 2.0)}

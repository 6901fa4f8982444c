"""Blocked correlations against pairwise ones, and the reader of list lines."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import correlations
from tidemark.sources import feeds


@pytest.mark.parametrize("block", [3, 100])
def test_blocks_give_every_pair_once(spark, block):
    draw = np.random.default_rng(1)
    values = draw.standard_normal((11, 60))
    values[3], values[4, :30], values[5] = 0.0, 0.25, values[6] * 3 + 1
    known = draw.random((11, 60)) < 0.8
    known[7, 5:] = False
    rows = [(f"p{i}", d, float(values[i, d])) for i in range(11) for d in range(60) if known[i, d]]
    series = spark.createDataFrame(rows, "name string, day int, value double")
    got = {(r["a"], r["b"]): (r["n_days"], r["correlation"]) for r in correlations.pairwise(series, 5, block).collect()}
    want = {}
    for a, b in ((a, b) for a in range(11) for b in range(11) if f"p{a}" < f"p{b}"):
        both = known[a] & known[b]
        x, y = values[a, both], values[b, both]
        if both.sum() >= 5:
            want[f"p{a}", f"p{b}"] = (both.sum(), None if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1])
    assert got.keys() == want.keys()
    for pair, (n, r) in want.items():
        assert got[pair][0] == n and got[pair][1] == (None if r is None else pytest.approx(r, abs=1e-12))
    assert correlations.pairwise(series.limit(0)).count() == 0


def test_list_lines(spark):
    lines = ["A,2024-01,[1.5,null,-2e3],3", "B,x,[[1,2.5],[3,null]],2", "[ ],after", "a,[x,1],b,c", "no list", "", "open,[1,2"]
    found = feeds.scan_list_lines(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [tuple(r) for r in found] == [
        (["A", "2024-01", "3"], 2, "flat", [1.5, None, -2000.0], None), (["B", "x", "2"], 2, "nested", None, [[1.0, 2.5], [3.0, None]]),
        (["after"], 0, "flat", [], None), (["a", "b", "c"], 1, "flat", [None, 1.0], None)]


def test_time_grows_in_line_with_a_list(spark):
    def seconds(n):
        line = spark.range(1).select(F.concat(F.lit("1,2,["), F.array_join(F.array_repeat(F.lit("1.5"), n), ","), F.lit("],9")).alias("line")).persist()
        line.count()
        start = time.perf_counter()
        assert line.select(F.size(feeds.fields_around_list("line"))).first()[0] == 4
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(400_000) < 5

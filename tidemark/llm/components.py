"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hot_keys import join_known
from tidemark.session import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones and itself, are
    linked to the smallest of them.  Links never outnumber those of the start by more than the nodes, and paths
    shorten by about half each time.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count(F.lit(1)).alias("n"))
        larger = stage(_moved(both.filter("b > a"), least).distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
        smaller = _moved(larger, least).filter("a != b")
        new = stage(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        if not _changed(links, new):
            break
        links = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _moved(links: DataFrame, least: DataFrame) -> DataFrame:
    """The far end ``b`` of each link, linked to the smallest neighbour of its near end ``a``."""
    return join_known(links, least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _changed(old: DataFrame, new: DataFrame) -> bool:
    """Whether two sets of distinct links differ, by count and two independent sums of hashes."""
    def mark(links: DataFrame):
        return links.agg(F.count(F.lit(1)), *(F.sum(F.xxhash64("a", "b", F.lit(k)).cast("decimal(20,0)")) for k in (1, 2))).first()

    return mark(old) != mark(new)

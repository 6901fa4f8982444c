"""Joins on keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with the most rows, whose values travel to the rows; any other key has less than this part of them.
HOT_KEYS = 1000


def join_known(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``known``, which has each of ``keys`` once and in ``n`` about how many rows have it.

    Rows of the :data:`HOT_KEYS` most frequent keys stay where they are; only the others are dealt out by key.
    """
    values = [c for c in known.columns if c not in (*keys, "n")]
    hot = known.orderBy(F.desc("n"), *keys).limit(HOT_KEYS).select(*keys, *values, F.lit(True).alias("__hot"))
    near = rows.join(F.broadcast(hot), keys, "left")
    rest = near.filter("__hot IS NULL").select(*rows.columns).join(known.select(*keys, *values), keys)
    return near.filter("__hot").select(*rest.columns).unionByName(rest)

"""Batches of one table that arrive with differing columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_batches(batches: Sequence[DataFrame], mode: str = "all") -> DataFrame:
    """All rows of all batches, with columns matched by name.

    ``all`` keeps every column that any batch has, null where a batch lacks it; ``shared`` keeps only the columns that
    every batch has, also if a batch has no rows.  Repeated rows stay.
    """
    if mode not in ("all", "shared"):
        raise ValueError(f"unknown mode {mode!r}; use all or shared")
    if mode == "shared":
        shared = [c for c in batches[0].columns if all(c in b.columns for b in batches)]
        batches = [b.select(*shared) for b in batches]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)

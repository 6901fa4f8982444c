"""Spark jobs against reference SQL run in DuckDB over the same tables."""

import pytest

from compare import data_dir, duck, frames_equal
from tidemark.plans import (
    execution_jobs,
)
from tidemark.plans.reference_sql import BY_QUERY


def test_order_divergence_drops_incomplete_rows(spark):
    base = data_dir("odd")
    rows = duck(base).execute(BY_QUERY["order_divergence_rows"]).df()
    want = rows.dropna(subset=["instrument", "usd_volume", "latency", "divergence"])
    got = execution_jobs.order_divergence_job(spark, base).toPandas()
    assert frames_equal(got, want) == []

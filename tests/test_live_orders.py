"""Order triggers and watchlist boards over the live stream, stopped and started again."""

import json
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from tidemark.streaming import orders


def feed_in_parts(base, folder):
    """The landed messages as four files: most orders trigger early, so the first two are short."""
    feed = pd.read_parquet(f"{base}/quote_feed.parquet").sort_values("msg_id")
    os.makedirs(f"{folder}/quote_feed.parquet")
    edges = [0, 3, 5, len(feed) // 2, len(feed)]
    return [(f"{folder}/quote_feed.parquet/part-{k}.parquet", feed.iloc[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]


def test_blocks_of_quotes_match_a_plain_search():
    draw = np.random.default_rng(3)
    limits = {"below": draw.random(3000) < 0.5, "value": draw.normal(0, 3, 3000), "us": draw.integers(0, 2500, 3000)}
    quotes, times = draw.normal(0, 1, 2000), np.arange(2000) + draw.integers(0, 50, 2000)
    found = orders.first_matches(limits, quotes, times)
    for below, value, since, at in zip(*limits.values(), found, strict=True):
        met = np.flatnonzero((times >= since) & (quotes <= value if below else quotes >= value))
        assert at == (met[0] if len(met) else -1)

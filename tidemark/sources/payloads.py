"""Landed JSON payloads of the quotes, scores and candles services.

Each payload is one text column per product.  ``from_json`` with an explicit
schema parses it; a payload of another shape (an error object, truncated
text) parses to null and yields no rows, leaving other products unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import from_epoch_ms, from_epoch_s

# The 13 scores of a snapshot, in the order they are delivered.
SCORE_NAMES = ["Ex", "Mc", "Rs", "Ra", "Os", "Cs", "Rp", "Rm", "Dc", "La", "Pf", "Cp", "Ds"]

CANDLES_SCHEMA = (
    "struct<candles: array<struct<timestamp: bigint, "
    "candle: struct<open: double, high: double, low: double, close: double>>>>"
)


def load_quote_history(payloads: DataFrame, as_of: str | None = None) -> DataFrame:
    """``[[epoch_ms, quote], ...]`` per symbol into (symbol, ts, quote), dates strictly before ``as_of``."""
    pairs = payloads.select("symbol", F.explode(F.from_json("payload", "array<array<string>>")).alias("p"))
    x = pairs.select(
        "symbol",
        from_epoch_ms(F.try_element_at("p", F.lit(1)).try_cast("bigint")).alias("ts"),
        F.try_element_at("p", F.lit(2)).try_cast("double").alias("quote"),
    ).filter(F.col("ts").isNotNull())
    if as_of is not None:
        x = x.filter(F.to_date("ts") < F.lit(as_of).cast("date"))
    return x


def load_score_history(scores: DataFrame) -> DataFrame:
    """Score snapshots to 17 typed fields; missing or extra list elements are null or ignored."""
    d = scores.dropDuplicates()
    return d.select(
        "symbol",
        from_epoch_ms("eod_ms").alias("eod_ts"),
        F.col("dp").alias("Dp"),
        *[F.try_element_at("scores", F.lit(i + 1)).alias(name) for i, name in enumerate(SCORE_NAMES)],
        from_epoch_ms("fcal_ms").alias("fcal_ts"),
        from_epoch_ms("lcal_ms").alias("lcal_ts"),
    )


def load_candles(payloads: DataFrame) -> DataFrame:
    """``{"candles": [{"timestamp": s, "candle": {...}}]}`` per symbol into OHLC rows (epoch seconds)."""
    c = payloads.select("symbol", F.explode(F.from_json("payload", CANDLES_SCHEMA)["candles"]).alias("c"))
    return c.select("symbol", from_epoch_s("c.timestamp").alias("ts"),
                    "c.candle.open", "c.candle.high", "c.candle.low", "c.candle.close")

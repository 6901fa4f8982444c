"""tidemark: market time-series analytics as Spark DataFrame jobs.

The package turns raw bid/ask ticks into an aligned book and OHLC bars,
cleans daily quote panels, computes returns, portfolios and indicators,
runs cross-sectional momentum backtests and sweeps, screens products on
metric tables, summarises execution feeds and investor accounts, and keeps
live quote boards with Structured Streaming.

Every operator is a plain function from DataFrame(s) to a DataFrame, so it
composes with ``DataFrame.transform``.  Key and time columns follow the long
layout ``(symbol, ts)``; nothing is collected to the driver.
"""

__version__ = "0.1.0"

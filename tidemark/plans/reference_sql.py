"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over views named like the landed tables
(``ticks``, ``daily_quotes``, ...), with the session time zone in UTC.  The
tests run them in DuckDB and compare with the Spark jobs; they are written
independently of the Spark code, as plain SQL with range joins and windows.
"""

from __future__ import annotations

# --------------------------------------------------------------------------
# Ticks
# --------------------------------------------------------------------------

ALIGNED_BOOK_SQL = """
WITH valid AS (
    SELECT * FROM ticks WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, side, ts ORDER BY line_no DESC, price DESC, size DESC NULLS LAST) AS rn
    FROM valid
),
winners AS (SELECT symbol, side, ts, price, size FROM ranked WHERE rn = 1),
events AS (
    SELECT symbol, ts,
           max(CASE WHEN side = 'BID' THEN 1 END) AS has_bid,
           max(CASE WHEN side = 'ASK' THEN 1 END) AS has_ask,
           max(CASE WHEN side = 'BID' THEN price END) AS bp,
           max(CASE WHEN side = 'BID' THEN size END) AS bs,
           max(CASE WHEN side = 'ASK' THEN price END) AS ap,
           max(CASE WHEN side = 'ASK' THEN size END) AS as_
    FROM winners GROUP BY symbol, ts
),
grouped AS (
    SELECT *,
           count(has_bid) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS gb,
           count(has_ask) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ga
    FROM events
),
filled AS (
    SELECT symbol, ts, gb, ga,
           first_value(bp) OVER (PARTITION BY symbol, gb ORDER BY ts) AS bid_price,
           first_value(bs) OVER (PARTITION BY symbol, gb ORDER BY ts) AS bid_size,
           first_value(ap) OVER (PARTITION BY symbol, ga ORDER BY ts) AS ask_price,
           first_value(as_) OVER (PARTITION BY symbol, ga ORDER BY ts) AS ask_size
    FROM grouped
)
SELECT symbol, ts, bid_price, ask_price, bid_size, ask_size,
       round_even((ask_price + bid_price) / 2 * 100000, 0) / 100000 AS mid,
       abs(ask_price - bid_price) AS spread
FROM filled
WHERE gb > 0 AND ga > 0
"""

_BARS = """
    first(mid ORDER BY ts) AS open, max(mid) AS high, min(mid) AS low, last(mid ORDER BY ts) AS close,
    avg(spread) AS spread, count(*)::BIGINT AS volume
"""

OHLC_BARS_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL})
SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts, {_BARS}
FROM book GROUP BY ALL
"""

HOURLY_SPREAD_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL})
SELECT symbol, hour(ts)::INTEGER AS hour, avg(spread) AS mean_spread, count(*)::BIGINT AS n
FROM book GROUP BY ALL
"""

SESSION_BARS_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL}),
s AS (SELECT *, CAST(ts + INTERVAL 2 HOUR AS DATE) AS sd FROM book),
labelled AS (
    SELECT symbol, ts, mid, spread, 'D' AS rule, CAST(sd AS TIMESTAMPTZ) - INTERVAL 2 HOUR AS label FROM s
    UNION ALL
    SELECT symbol, ts, mid, spread, 'B',
           CAST(CASE isodow(sd) WHEN 6 THEN sd - 1 WHEN 7 THEN sd - 2 ELSE sd END AS TIMESTAMPTZ) FROM s
    UNION ALL
    SELECT symbol, ts, mid, spread, 'W', CAST(sd + CAST(7 - isodow(sd) AS INTEGER) AS TIMESTAMPTZ) FROM s
)
SELECT symbol, rule, label, {_BARS} FROM labelled GROUP BY ALL
"""

PROJECT_BOOK_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL})
SELECT symbol, ts, ask_price, bid_price, spread, CAST(NULL AS DOUBLE) AS turnover FROM book
"""

TICK_GAPS_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL}),
g AS (
    SELECT symbol, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) AS gap
    FROM book
),
modes AS (
    SELECT symbol, gap, count(*) AS c,
           row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, gap ASC) AS r
    FROM g WHERE gap IS NOT NULL GROUP BY symbol, gap
)
SELECT g.symbol, count(g.gap)::BIGINT AS n_gaps, avg(g.gap) AS mean_us, stddev_samp(g.gap) AS std_us,
       min(g.gap)::BIGINT AS min_us,
       quantile_cont(g.gap, 0.25) AS q25_us, quantile_cont(g.gap, 0.5) AS q50_us, quantile_cont(g.gap, 0.75) AS q75_us,
       max(g.gap)::BIGINT AS max_us,
       any_value(m.gap)::BIGINT AS mode_us, any_value(m.c)::BIGINT AS mode_count
FROM g LEFT JOIN modes m ON m.symbol = g.symbol AND m.r = 1
GROUP BY g.symbol
"""

TRADING_HOURS_SQL = """
SELECT * FROM ticks
WHERE NOT ((isodow(ts) = 5 AND hour(ts) >= 23) OR isodow(ts) = 6 OR (isodow(ts) = 7 AND hour(ts) < 21))
"""

SELECT_TICK_FILES_SQL = """
WITH p AS (
    SELECT *, regexp_extract(source_file, '^([^/]+)/([^/-]+)-([A-Za-z]+)-([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{1,2})\\.csv$',
                             ['sym', 'fsym', 'side', 'y', 'm', 'd', 'h']) AS f
    FROM ticks
)
SELECT symbol, f.side AS file_side, ts, price, size, source_file, line_no
FROM p
WHERE f.side <> '' AND make_date(f.y::INT, f.m::INT, f.d::INT) = DATE '2024-03-05' AND f.h::INT = 5
"""

MISSING_TICK_HOURS_SQL = """
WITH bounds AS (SELECT CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi FROM ticks),
hours AS (
    SELECT unnest(generate_series(CAST(lo AS TIMESTAMPTZ), CAST(hi + 1 AS TIMESTAMPTZ) - INTERVAL 1 HOUR,
                                  INTERVAL 1 HOUR)) AS hour_start FROM bounds
),
open_hours AS (
    SELECT hour_start FROM hours
    WHERE NOT ((isodow(hour_start) = 5 AND hour(hour_start) >= 23) OR isodow(hour_start) = 6
               OR (isodow(hour_start) = 7 AND hour(hour_start) < 21))
),
slots AS (
    SELECT s.symbol, h.hour_start, side
    FROM (SELECT DISTINCT symbol FROM ticks) s, open_hours h, (VALUES ('BID'), ('ASK')) v(side)
),
present AS (
    SELECT DISTINCT symbol, side, date_trunc('hour', ts) AS hour_start FROM ticks
    WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
)
SELECT * FROM slots ANTI JOIN present USING (symbol, hour_start, side)
"""

# --------------------------------------------------------------------------
# Daily quotes
# --------------------------------------------------------------------------

CLEAN_QUOTES_CTE = """
clean AS (
    SELECT symbol, ts,
           CASE WHEN count(DISTINCT quote) = 1 AND NOT isnan(max(quote)) AND max(quote) > 0 THEN max(quote) END AS quote
    FROM daily_quotes GROUP BY symbol, ts
)
"""

_SPAN_GRID = """
cal AS (SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS idx FROM (SELECT DISTINCT ts FROM clean)),
ci AS (SELECT c.symbol, c.ts, c.quote, cal.idx FROM clean c JOIN cal USING (ts)),
span AS (SELECT symbol, min(idx) AS lo, max(idx) AS hi FROM ci GROUP BY symbol),
g AS (
    SELECT s.symbol, cal.ts, cal.idx, ci.quote
    FROM span s JOIN cal ON cal.idx BETWEEN s.lo AND s.hi
    LEFT JOIN ci ON ci.symbol = s.symbol AND ci.idx = cal.idx
)
"""

ALIGN_PANEL_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
days AS (SELECT DISTINCT ts FROM clean),
syms AS (SELECT DISTINCT symbol FROM clean)
SELECT s.symbol, d.ts, c.quote FROM syms s CROSS JOIN days d LEFT JOIN clean c ON c.symbol = s.symbol AND c.ts = d.ts
"""

LOG_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {_SPAN_GRID}
SELECT symbol, ts, ln(quote) - ln(lag(quote) OVER (PARTITION BY symbol ORDER BY idx)) AS log_return FROM g
"""

SIMPLE_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {_SPAN_GRID},
f AS (SELECT *, last_value(quote IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qf FROM g)
SELECT symbol, ts, qf / lag(qf) OVER (PARTITION BY symbol ORDER BY idx) - 1 AS simple_return FROM f
"""

CUMULATIVE_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {_SPAN_GRID},
r AS (SELECT *, ln(quote) - ln(lag(quote) OVER (PARTITION BY symbol ORDER BY idx)) AS lr FROM g),
c AS (SELECT symbol, ts, sum(coalesce(lr, 0)) OVER (PARTITION BY symbol ORDER BY idx
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM r)
SELECT symbol, ts, cum, greatest(cum, -1.0) AS cum_floored FROM c
"""

TOTAL_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT * FROM clean WHERE quote IS NOT NULL),
l AS (SELECT *, lag(quote) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM good)
SELECT symbol, count(*)::BIGINT AS n,
       last(quote ORDER BY ts) / first(quote ORDER BY ts) - 1 AS ratio_return,
       coalesce(sum(ln(quote) - ln(prev)), 0) AS log_sum,
       exp(coalesce(sum(ln(quote) - ln(prev)), 0)) - 1 AS log_as_simple,
       coalesce(product(quote / prev), 1) - 1 AS compounded
FROM l GROUP BY symbol
"""

RESAMPLE_LAST_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT symbol, CAST(ts AS DATE) AS d, quote FROM clean WHERE quote IS NOT NULL),
p AS (
    SELECT symbol, 'W' AS rule, d + CAST((5 - isodow(d) + 7) % 7 AS INTEGER) AS period, d, quote FROM good
    UNION ALL
    SELECT symbol, 'M', last_day(d), d, quote FROM good
),
last_q AS (SELECT symbol, rule, period, last(quote ORDER BY d) AS quote FROM p GROUP BY ALL),
spans AS (SELECT symbol, rule, min(period) AS lo, max(period) AS hi FROM last_q GROUP BY ALL),
grid AS (
    SELECT symbol, rule, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS period
    FROM spans WHERE rule = 'W'
    UNION ALL
    SELECT symbol, rule, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                                               INTERVAL 1 MONTH)) AS DATE))
    FROM spans WHERE rule = 'M'
)
SELECT g.symbol, g.rule, g.period AS ts, l.quote
FROM grid g LEFT JOIN last_q l USING (symbol, rule, period)
"""

QUOTE_CANDLES_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT symbol, CAST(ts AS DATE) AS d, quote FROM clean WHERE quote IS NOT NULL),
p AS (
    SELECT symbol, '1w' AS resolution, d - CAST(isodow(d) - 1 AS INTEGER) AS period, d, quote FROM good
    UNION ALL
    SELECT symbol, '1mn', CAST(date_trunc('month', d) AS DATE), d, quote FROM good
)
SELECT symbol, resolution, period AS ts, first(quote ORDER BY d) AS open, max(quote) AS high, min(quote) AS low,
       last(quote ORDER BY d) AS close, count(*)::BIGINT AS n
FROM p GROUP BY ALL
"""

LAST_N_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT * FROM clean WHERE quote IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rd,
                row_number() OVER (PARTITION BY symbol ORDER BY ts ASC) AS ra FROM good)
SELECT 'tail' AS "end", symbol, ts, quote FROM r WHERE rd <= 21
UNION ALL
SELECT 'head', symbol, ts, quote FROM r WHERE ra <= 21
"""

BUSINESS_DAYS_SQL = "SELECT symbol, ts, quote FROM daily_quotes WHERE isodow(ts) <= 5"

TIME_RANGE_SQL = """
SELECT symbol, ts, quote FROM daily_quotes
WHERE ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2023-12-31 00:00:00+00'
  AND CAST(ts AS DATE) < DATE '2023-07-01'
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
f AS (SELECT *, last_value(quote IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qf
      FROM clean),
r AS (SELECT *, qf / lag(qf) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS r FROM f)
SELECT symbol, ts,
       CASE WHEN count(r) OVER w = 21 THEN stddev_samp(r) OVER w END AS vol21
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

RATE_OF_CHANGE_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT * FROM clean WHERE quote IS NOT NULL)
SELECT symbol, ts, quote - lag(quote, 10) OVER w AS momentum10, 100 * (quote / lag(quote, 10) OVER w - 1) AS roc10
FROM good WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""

MOVING_AVERAGES_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS i FROM clean WHERE quote IS NOT NULL),
w AS (
    SELECT a.symbol, a.ts, count(*) AS k, avg(b.quote) AS sma, sum((b.i - a.i + 20) * b.quote) / 210.0 AS wma,
           stddev_pop(b.quote) AS sd
    FROM good a JOIN good b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 19 AND a.i
    GROUP BY a.symbol, a.ts
)
SELECT symbol, ts,
       CASE WHEN k = 20 THEN sma END AS sma20, CASE WHEN k = 20 THEN wma END AS wma20,
       CASE WHEN k = 20 THEN sma + 2 * sd END AS boll_upper, CASE WHEN k = 20 THEN sma - 2 * sd END AS boll_lower
FROM w
"""

# --------------------------------------------------------------------------
# Products, screens, accounts, feeds
# --------------------------------------------------------------------------

UNIVERSE_CTE = """
recs AS (SELECT page_id, unnest(content) AS c FROM universe_pages),
products AS (
    SELECT c.productName AS symbol, arg_max(c, page_id) AS c FROM recs
    WHERE c.productName IS NOT NULL GROUP BY c.productName
)
"""

UNIVERSE_REFRESH_SQL = f"""
WITH {UNIVERSE_CTE}
SELECT symbol, c.status AS status, make_timestamptz(c.migrationDate * 1000) AS migration_ts,
       make_timestamptz(c.validationDate * 1000) AS validation_ts
FROM products
"""

UNIVERSE_COUNTS_SQL = f"""
WITH {UNIVERSE_CTE}
SELECT c.status AS status, count(*)::BIGINT AS n_products FROM products GROUP BY ROLLUP (c.status)
"""

SCREEN_SQL = """
WITH rules(metric, lo, hi, period) AS (VALUES ('drawdown', -10.0, 0.0, '6m'), ('return', 5.0, 100.0, '1m')),
hits AS (
    SELECT DISTINCT m.symbol, r.metric FROM screen_metrics m JOIN rules r
      ON m.metric = r.metric AND m.period = r.period
    WHERE m.value IS NOT NULL AND NOT isnan(m.value) AND m.value BETWEEN r.lo AND r.hi
)
SELECT symbol FROM hits GROUP BY symbol HAVING count(*) = 2
"""

RANKED_PAGE_SQL = """
WITH best AS (
    SELECT symbol, max(value) AS value FROM screen_metrics
    WHERE metric = 'return' AND period = '12m' AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY symbol
),
r AS (SELECT row_number() OVER (ORDER BY value DESC, symbol ASC)::BIGINT AS position, symbol, value FROM best)
SELECT * FROM r WHERE position BETWEEN 1 AND 50
"""

LATEST_ORDER_STATUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM investor_orders),
r AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY updated_ts DESC, (status = 'PENDING') ASC, status ASC) AS rn
    FROM d
)
SELECT order_id, account_id, symbol, kind, side, type, amount, quote,
       thresholds.quote_stop_loss AS stop_loss, thresholds.quote_take_profit AS take_profit,
       created_ts, status, updated_ts
FROM r WHERE rn = 1
"""

OPEN_POSITIONS_SQL = """
SELECT account_id, symbol, count(*)::BIGINT AS n_trades, sum(amount) AS net_amount,
       CASE WHEN sum(abs(amount)) <> 0 THEN sum(abs(amount) * open_quote) / sum(abs(amount)) END AS avg_open_quote
FROM investor_trades WHERE status = 'OPEN' GROUP BY ALL
"""

INVESTOR_ACCOUNT_REPORT_SQL = f"""
WITH cur AS ({LATEST_ORDER_STATUS_SQL}),
o AS (SELECT account_id, count(*) FILTER (WHERE status = 'PENDING')::BIGINT AS n_pending,
             count(*) FILTER (WHERE status = 'EXECUTED')::BIGINT AS n_executed FROM cur GROUP BY account_id),
t AS (SELECT account_id, count(*)::BIGINT AS n_open_trades, sum(amount) AS open_amount
      FROM investor_trades WHERE status = 'OPEN' GROUP BY account_id)
SELECT a.account_id, a.leverage, coalesce(t.n_open_trades, 0)::BIGINT AS n_open_trades,
       coalesce(t.open_amount, 0.0) AS open_amount, coalesce(o.n_pending, 0)::BIGINT AS n_pending,
       coalesce(o.n_executed, 0)::BIGINT AS n_executed
FROM investor_accounts a LEFT JOIN t USING (account_id) LEFT JOIN o USING (account_id)
"""

# Only the leverage feed holds a bracketed list, so the other feeds split on every comma.
_FEED_LINES_CTE = """
lines AS (SELECT DISTINCT ON (symbol, feed, line_no) * FROM feed_lines),
parsed AS (
    SELECT symbol, feed, line_no, line,
           string_split(line, ',') AS f
    FROM lines WHERE line IS NOT NULL AND NOT regexp_matches(line, '^\\s*$')
)
"""


def _num(i: int) -> str:
    return (f"CASE WHEN regexp_matches(trim(f[{i}]), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST(trim(f[{i}]) AS DOUBLE) END")


_TS = ("CASE WHEN regexp_matches(trim(f[1]), '^[+-]?[0-9]+$') "
       "THEN make_timestamptz(TRY_CAST(trim(f[1]) AS BIGINT) * 1000) END")

ORDER_DIVERGENCE_ROWS_SQL = f"""
WITH {_FEED_LINES_CTE}
SELECT symbol, line_no, {_TS} AS ts,
       CASE WHEN f[2] IS NULL OR f[2] IN ('', 'nan', 'N/A') THEN NULL ELSE f[2] END AS instrument,
       {_num(3)} AS usd_volume, {_num(4)} AS latency, {_num(5)} AS divergence
FROM parsed WHERE feed = 'ORDER_DIVERGENCE' AND {_TS} IS NOT NULL
"""

MEDIAN_LATENCY_SQL = f"""
WITH od AS ({ORDER_DIVERGENCE_ROWS_SQL})
SELECT symbol, instrument, median(latency) AS median_latency FROM od
WHERE instrument IS NOT NULL AND latency IS NOT NULL GROUP BY ALL
"""

RETURN_DIVERGENCE_SQL = f"""
WITH {_FEED_LINES_CTE}
SELECT symbol, line_no, {_TS} AS ts, {_num(2)} AS quote, {_num(3)} AS quote_after_avg_divergence
FROM parsed WHERE feed = 'RETURN_DIVERGENCE' AND {_TS} IS NOT NULL
"""

DAILY_FIXED_DIVERGENCE_SQL = f"""
WITH {_FEED_LINES_CTE}
SELECT symbol, line_no, {_TS} AS ts, {_num(2)} AS profit_difference
FROM parsed WHERE feed = 'DAILY_FIXED_DIVERGENCE' AND {_TS} IS NOT NULL
"""

LOAD_SCORE_HISTORY_SQL = """
SELECT symbol, make_timestamptz(eod_ms * 1000) AS eod_ts, dp AS Dp,
       scores[1] AS Ex, scores[2] AS Mc, scores[3] AS Rs, scores[4] AS Ra, scores[5] AS Os, scores[6] AS Cs,
       scores[7] AS Rp, scores[8] AS Rm, scores[9] AS Dc, scores[10] AS La, scores[11] AS Pf, scores[12] AS Cp,
       scores[13] AS Ds, make_timestamptz(fcal_ms * 1000) AS fcal_ts, make_timestamptz(lcal_ms * 1000) AS lcal_ts
FROM (SELECT DISTINCT * FROM score_history)
"""

DEDUPE_KEEP_FIRST_SQL = """
WITH m AS (
    SELECT msg_id, TRY_CAST(json_extract_string(value, '$.productName') AS VARCHAR) AS symbol,
           TRY_CAST(json_extract(value, '$.quote') AS DOUBLE) AS quote,
           TRY_CAST(json_extract(value, '$.timestamp') AS BIGINT) AS t
    FROM quote_feed WHERE json_valid(value) AND value <> ''
)
SELECT symbol, make_timestamptz(t * 1000) AS ts, arg_min(quote, msg_id) AS quote, min(msg_id) AS msg_id
FROM m WHERE symbol IS NOT NULL AND t IS NOT NULL AND quote IS NOT NULL GROUP BY symbol, t
"""


COMPOUNDED_RETURNS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {_SPAN_GRID},
f AS (SELECT *, last_value(quote IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qf FROM g),
r AS (SELECT *, qf / lag(qf) OVER (PARTITION BY symbol ORDER BY idx) - 1 AS r FROM f)
SELECT symbol, ts, coalesce(product(1 + r) OVER (PARTITION BY symbol ORDER BY idx
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) - 1 AS compounded
FROM r
"""

SHIFTED_RETURNS_SQL = f"""
WITH clean AS (
    SELECT symbol, ts,
           CASE WHEN count(DISTINCT quote) = 1 AND NOT isnan(max(quote)) AND max(quote) > 0 THEN max(quote) END AS quote
    FROM daily_quotes WHERE isodow(ts) <= 5 GROUP BY symbol, ts
), {_SPAN_GRID},
r AS (SELECT *, ln(quote) - ln(lag(quote) OVER (PARTITION BY symbol ORDER BY idx)) AS ret FROM g)
SELECT symbol, ts, ret, lag(ret) OVER w AS past, lead(ret) OVER w AS future
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY idx)
"""

MOMENTUM_FACTOR_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT * FROM clean WHERE quote IS NOT NULL),
m AS (SELECT symbol, year(ts) * 12 + month(ts) - 1 AS midx, last(quote ORDER BY ts) AS q FROM good GROUP BY ALL),
spans AS (SELECT symbol, min(midx) AS lo, max(midx) AS hi FROM m GROUP BY symbol),
grid AS (SELECT symbol, unnest(generate_series(lo, hi)) AS midx FROM spans),
ks AS (SELECT * FROM (VALUES (1), (3), (6), (12)) v(k))
SELECT g.symbol, ks.k::INTEGER AS k,
       last_day(make_date(CAST(g.midx // 12 AS BIGINT), CAST(g.midx % 12 + 1 AS BIGINT), 1)) AS ts,
       ln(a.q) - ln(b.q) AS factor
FROM grid g CROSS JOIN ks
LEFT JOIN m a ON a.symbol = g.symbol AND a.midx = g.midx
LEFT JOIN m b ON b.symbol = g.symbol AND b.midx = g.midx - ks.k
"""

COMMON_DATES_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
good AS (SELECT * FROM clean WHERE quote IS NOT NULL),
chosen AS (SELECT symbol FROM good GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 3),
picked AS (SELECT * FROM good WHERE symbol IN (SELECT symbol FROM chosen)),
days AS (SELECT ts FROM picked GROUP BY ts HAVING count(*) = (SELECT count(*) FROM chosen))
SELECT symbol, ts, quote FROM picked WHERE ts IN (SELECT ts FROM days)
"""

TRAILING_RANGE_SQL = """
WITH r(range, lo) AS (
    VALUES ('1D', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 1 DAY),
           ('1W', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 7 DAY),
           ('1M', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 1 MONTH),
           ('3M', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 3 MONTH),
           ('6M', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 6 MONTH),
           ('1Y', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 12 MONTH),
           ('2Y', TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 24 MONTH),
           ('ALL', NULL)
)
SELECT r.range, q.symbol, q.ts, q.quote FROM daily_quotes q JOIN r
  ON q.ts <= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND (r.lo IS NULL OR q.ts >= r.lo)
"""

UNIVERSE_BY_STATUS_SQL = f"""
WITH {UNIVERSE_CTE},
p AS (SELECT symbol, c.status AS status FROM products)
SELECT 'ACTIVE' AS filter, symbol, status FROM p WHERE status = 'ACTIVE'
UNION ALL SELECT 'DELETED', symbol, status FROM p WHERE status = 'DELETED'
UNION ALL SELECT 'ALL', symbol, status FROM p
"""

SEARCH_SYMBOLS_SQL = f"""
WITH {UNIVERSE_CTE}
SELECT symbol, c.status AS status FROM products WHERE contains(symbol, 'AB')
"""

SPLIT_SYMBOL_SQL = f"""
WITH {UNIVERSE_CTE},
c AS (SELECT symbol, upper(symbol) || '.4.20' AS code FROM products)
SELECT symbol, code, upper(split_part(code, '.', 1)) AS ticker, substr(code, strpos(code, '.') + 1) AS suffix FROM c
"""

_NAMED_RULES = """
rules(screen, rule_id, metric, lo, hi, period) AS (VALUES
    ('return_drawdown', 0, 'drawdown', -10.0, 0.0, '6m'), ('return_drawdown', 1, 'return', 5.0, 100.0, '1m'),
    ('ds_75', 0, 'd-score', 75.0, 100.0, 'actual'),
    ('pf_9_5', 0, 'Pf', 9.5, 10.0, 'actual'),
    ('rp_9_5', 0, 'R+', 9.5, 10.0, 'actual'),
    ('os_9_5', 0, 'Os', 9.5, 10.0, 'actual'),
    ('low_sc', 0, 'Sc', 0.0, 2.99, 'actual'), ('low_sc', 1, 'Os', 7.01, 10.0, 'actual'),
    ('low_sc', 2, 'Cs', 7.01, 10.0, 'actual'), ('low_sc', 3, 'Pf', 7.01, 10.0, 'actual'),
    ('low_sc', 4, 'R-', 7.01, 10.0, 'actual'), ('low_sc', 5, 'Ex', 7.01, 10.0, 'actual'),
    ('low_sc', 6, 'Rs', 7.01, 10.0, 'actual'), ('low_sc', 7, 'Mc', 7.01, 10.0, 'actual'),
    ('mid_sc', 0, 'Sc', 4.01, 5.99, 'actual'), ('mid_sc', 1, 'La', 9.01, 10.0, 'actual'),
    ('mid_sc', 2, 'Pf', 9.01, 10.0, 'actual'), ('mid_sc', 3, 'Ex', 7.01, 10.0, 'actual'),
    ('mid_sc', 4, 'Rs', 7.01, 10.0, 'actual'), ('mid_sc', 5, 'Mc', 7.01, 10.0, 'actual')
),
n_rules AS (SELECT screen, count(*) AS n FROM rules GROUP BY screen),
hits AS (
    SELECT DISTINCT r.screen, r.rule_id, m.symbol FROM screen_metrics m JOIN rules r
      ON m.metric = r.metric AND m.period = r.period
    WHERE m.value IS NOT NULL AND NOT isnan(m.value) AND m.value BETWEEN r.lo AND r.hi
),
members AS (
    SELECT h.screen, h.symbol FROM hits h JOIN n_rules n USING (screen)
    GROUP BY h.screen, h.symbol, n.n HAVING count(*) = n.n
)
"""

SCREEN_MEMBERS_SQL = f"""
WITH {_NAMED_RULES}
SELECT screen, symbol, (count(*) OVER (PARTITION BY screen))::BIGINT AS n_members FROM members
"""

SCREEN_DASHBOARD_SQL = f"""
WITH {_NAMED_RULES},
q AS (SELECT symbol, ts, CASE WHEN isnan(quote) THEN NULL ELSE quote END AS quote FROM (SELECT DISTINCT symbol, ts, quote FROM daily_quotes))
SELECT m.screen, q.symbol, q.ts, q.quote FROM members m JOIN q USING (symbol)
"""

SCREEN_INTERSECT_SQL = f"""
WITH {UNIVERSE_CTE}
SELECT symbol FROM ({SCREEN_SQL}) s WHERE symbol IN (SELECT symbol FROM products)
"""

ORDER_PAGE_SQL = f"""
WITH cur AS ({LATEST_ORDER_STATUS_SQL}),
r AS (
    SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY created_ts DESC, order_id ASC))::BIGINT
           AS position, order_id, created_ts
    FROM cur WHERE kind = 'CONDITIONAL' AND status = 'PENDING'
)
SELECT * FROM r WHERE position BETWEEN 1 AND 20
"""

ORDERS_BY_STATUS_SQL = f"""
WITH cur AS ({LATEST_ORDER_STATUS_SQL})
SELECT order_id, account_id, symbol, kind, status, amount, updated_ts FROM cur WHERE status = 'PENDING'
"""

TRADES_BY_STATUS_SQL = """
SELECT trade_id, account_id, symbol, status, amount, open_ts, open_quote, close_ts, close_quote
FROM investor_trades WHERE status = 'OPEN'
"""

ACCOUNT_LOOKUP_SQL = """
SELECT i.account_id, a.account_id IS NOT NULL AS found, a.leverage, a.opened_ts
FROM (SELECT DISTINCT account_id FROM investor_orders) i LEFT JOIN investor_accounts a USING (account_id)
"""

LOAD_ORDERS_SQL = """
SELECT order_id, account_id, symbol, kind, side, type, amount, quote,
       thresholds.quote_stop_loss AS stop_loss, thresholds.quote_take_profit AS take_profit,
       created_ts, status, updated_ts
FROM (SELECT DISTINCT * FROM investor_orders)
"""

MEDIAN_DIVERGENCE_SQL = f"""
WITH od AS ({ORDER_DIVERGENCE_ROWS_SQL})
SELECT symbol, instrument, median(divergence) AS median_divergence FROM od
WHERE instrument IS NOT NULL AND divergence IS NOT NULL GROUP BY ALL
"""

EXECUTION_FEED_REPORT_SQL = f"""
WITH od AS ({ORDER_DIVERGENCE_ROWS_SQL})
SELECT symbol, instrument, count(*)::BIGINT AS n_orders, median(latency) AS median_latency,
       median(divergence) AS median_divergence
FROM od WHERE instrument IS NOT NULL GROUP BY ALL
"""

APPROX_MEDIAN_LATENCY_COUNTS_SQL = f"""
WITH od AS ({ORDER_DIVERGENCE_ROWS_SQL})
SELECT instrument, count(*)::BIGINT AS n FROM od
WHERE instrument IS NOT NULL AND latency IS NOT NULL GROUP BY ALL
"""

MONTHLY_DIVERGENCE_SQL = f"""
WITH {_FEED_LINES_CTE}
SELECT symbol, line_no, {_TS} AS ts, {_num(2)} AS average_divergence, {_num(3)} AS monthly_divergence
FROM parsed WHERE feed = 'MONTHLY_DIVERGENCE' AND {_TS} IS NOT NULL
"""

DAILY_REAL_DIVERGENCE_SQL = f"""
WITH {_FEED_LINES_CTE}
SELECT symbol, line_no, {_TS} AS ts, {_num(2)} AS profit_difference
FROM parsed WHERE feed = 'DAILY_REAL_DIVERGENCE' AND {_TS} IS NOT NULL
"""

_NUM_RE = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"

VOLATILITY_RATIO_SQL = f"""
WITH {_FEED_LINES_CTE},
lev AS (
    SELECT symbol, line_no, {_TS} AS ts,
           CASE WHEN regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS periods,
           CASE WHEN regexp_matches(line, '\\[.*\\]') THEN
               CASE WHEN trim(regexp_extract(line, '\\[(.*)\\]', 1)) = '' THEN []::DOUBLE[]
                    ELSE list_transform(string_split(regexp_extract(line, '\\[(.*)\\]', 1), ','),
                                        lambda x: CASE WHEN regexp_matches(trim(x), '{_NUM_RE}')
                                                  THEN TRY_CAST(trim(x) AS DOUBLE) END) END
           END AS list
    FROM parsed WHERE feed = 'AVG_LEVERAGE'
)
SELECT symbol, line_no, ts, periods, list, list[-1] AS ratio FROM lev WHERE ts IS NOT NULL
"""

STREAM_MESSAGES_SQL = """
WITH m AS (
    SELECT msg_id, json_extract_string(value, '$.productName') AS symbol,
           TRY_CAST(json_extract(value, '$.quote') AS DOUBLE) AS quote,
           TRY_CAST(json_extract(value, '$.timestamp') AS BIGINT) AS t
    FROM quote_feed WHERE value <> '' AND json_valid(value)
)
SELECT msg_id, symbol, quote, make_timestamptz(t * 1000) AS ts FROM m WHERE symbol IS NOT NULL AND t IS NOT NULL
"""

STREAM_SUBSCRIBE_SQL = f"""
WITH {UNIVERSE_CTE}
SELECT * FROM ({STREAM_MESSAGES_SQL}) m
WHERE symbol IN (SELECT symbol FROM products WHERE c.status = 'ACTIVE')
"""

LIVE_QUOTE_BOARD_SQL = f"""
WITH m AS ({STREAM_MESSAGES_SQL})
SELECT symbol, arg_max(quote, (ts, msg_id)) AS quote, max(ts) AS ts, count(*)::BIGINT AS n_updates
FROM m WHERE quote IS NOT NULL GROUP BY symbol
"""

STREAM_TICK_RANGE_SQL = f"""
WITH m AS ({STREAM_MESSAGES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, msg_id DESC) AS rn
      FROM m WHERE quote IS NOT NULL)
SELECT symbol, count(*)::BIGINT AS n, min(quote) AS min_quote, max(quote) AS max_quote FROM r WHERE rn <= 100
GROUP BY symbol
"""

QUOTE_SNAPSHOT_SQL = """
SELECT symbol, ts, CASE WHEN isnan(quote) THEN NULL ELSE quote END AS quote,
       DATE '2024-03-15' AS snapshot_date
FROM (SELECT DISTINCT symbol, ts, quote FROM daily_quotes)
"""

FILL_BARS_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL}),
bars AS (
    SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts, {_BARS}
    FROM book GROUP BY ALL
),
spans AS (SELECT symbol, min(ts) AS lo, max(ts) AS hi FROM bars GROUP BY symbol),
grid AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS ts FROM spans),
j AS (SELECT g.symbol, g.ts, b.open, b.high, b.low, b.close, b.spread, b.volume
      FROM grid g LEFT JOIN bars b USING (symbol, ts))
SELECT symbol, 'keep' AS policy, ts, open, high, low, close, spread, coalesce(volume, 0)::BIGINT AS volume FROM j
UNION ALL
SELECT symbol, 'ffill', ts,
       last_value(open IGNORE NULLS) OVER w, last_value(high IGNORE NULLS) OVER w,
       last_value(low IGNORE NULLS) OVER w, last_value(close IGNORE NULLS) OVER w,
       last_value(spread IGNORE NULLS) OVER w, coalesce(volume, 0)::BIGINT
FROM j WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


BUILD_BAR_STORE_SQL = f"""
WITH book AS ({ALIGNED_BOOK_SQL})
SELECT symbol, '1min' AS resolution, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts,
       {_BARS}
FROM book GROUP BY ALL
UNION ALL
SELECT symbol, '1h', time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), {_BARS}
FROM book GROUP BY ALL
"""

LAND_TICK_HOURS_SQL = """
SELECT symbol, side, ts, price, size, line_no AS seq, CAST(ts AS DATE) AS date, hour(ts)::INTEGER AS hour
FROM (SELECT DISTINCT * FROM ticks)
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL
  AND NOT ((isodow(ts) = 5 AND hour(ts) >= 23) OR isodow(ts) = 6 OR (isodow(ts) = 7 AND hour(ts) < 21))
"""

SCAN_ANALYTICS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (symbol, feed, line_no) * FROM feed_lines),
x AS (
    SELECT symbol, feed, line_no, line,
           line IS NULL OR regexp_matches(line, '^\\s*$') AS blank,
           string_split(regexp_replace(line, '\\[.*\\]', 'LIST'), ',') AS f,
           regexp_matches(line, '\\[.*\\]') AS has_list
    FROM lines
),
y AS (
    SELECT *, NOT blank AND regexp_matches(trim(coalesce(f[1], '')), '^[+-]?[0-9]+$') AS parsed,
           CASE feed
             WHEN 'AVG_LEVERAGE' THEN NOT regexp_matches(trim(coalesce(f[2], '')), '^[+-]?[0-9]+$')
                                      OR NOT (has_list AND f[3] = 'LIST')
             WHEN 'ORDER_DIVERGENCE' THEN f[2] IS NULL OR f[2] IN ('', 'nan', 'N/A') OR {_num(3)} IS NULL
                                          OR {_num(4)} IS NULL OR {_num(5)} IS NULL
             WHEN 'RETURN_DIVERGENCE' THEN {_num(2)} IS NULL OR {_num(3)} IS NULL
             WHEN 'MONTHLY_DIVERGENCE' THEN {_num(2)} IS NULL OR {_num(3)} IS NULL
             ELSE {_num(2)} IS NULL
           END AS has_null
    FROM x
)
SELECT symbol, feed, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE blank)::BIGINT AS n_blank,
       count(*) FILTER (WHERE parsed)::BIGINT AS n_rows,
       count(*) FILTER (WHERE parsed AND has_null)::BIGINT AS n_incomplete
FROM y GROUP BY symbol, feed
"""


# --------------------------------------------------------------------------
# Momentum research
# --------------------------------------------------------------------------

_WEEKDAY_CLEAN = """
clean AS (
    SELECT symbol, ts,
           CASE WHEN count(DISTINCT quote) = 1 AND NOT isnan(max(quote)) AND max(quote) > 0 THEN max(quote) END AS quote
    FROM daily_quotes WHERE isodow(ts) <= 5 GROUP BY symbol, ts
),
good AS (SELECT symbol, ts, CAST(ts AS DATE) AS d, quote FROM clean WHERE quote IS NOT NULL)
"""


def _period_panel(timeframe: str, crop: bool = True) -> str:
    """CTEs cal(period, pidx), qi(symbol, period, pidx, q) and r(symbol, pidx, r) for D, W or M."""
    if timeframe == "D":
        days = "SELECT DISTINCT CAST(ts AS DATE) AS period FROM clean"
        if crop:
            days += " WHERE CAST(ts AS DATE) BETWEEN (SELECT min(d) FROM good) AND (SELECT max(d) FROM good)"
        per = "SELECT symbol, d AS period, ts, quote FROM good"
        cal = f"SELECT period, row_number() OVER (ORDER BY period) - 1 AS pidx FROM ({days})"
    elif timeframe == "W":
        per = "SELECT symbol, d + CAST((5 - isodow(d) + 7) % 7 AS INTEGER) AS period, ts, quote FROM good"
        cal = ("SELECT period, row_number() OVER (ORDER BY period) - 1 AS pidx FROM ("
               "SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period "
               "FROM per)")
    else:
        per = "SELECT symbol, last_day(d) AS period, ts, quote FROM good"
        cal = ("SELECT period, row_number() OVER (ORDER BY period) - 1 AS pidx FROM ("
               "SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(period)), "
               "date_trunc('month', max(period)), INTERVAL 1 MONTH)) AS DATE)) AS period FROM per)")
    return f"""
per AS ({per}),
cal AS ({cal}),
qi AS (SELECT q.symbol, q.period, cal.pidx, q.q FROM
       (SELECT symbol, period, last(quote ORDER BY ts) AS q FROM per GROUP BY ALL) q JOIN cal USING (period)),
r AS (SELECT a.symbol, a.pidx, ln(a.q) - ln(b.q) AS r FROM qi a JOIN qi b ON a.symbol = b.symbol AND b.pidx = a.pidx - 1)
"""


_SIGNALS = """
sig AS (SELECT symbol, pidx + 1 AS pidx, r AS past FROM r WHERE r > 0 AND pidx + 1 IN (SELECT pidx FROM cal)),
sigf AS (SELECT s.*, f.r AS future FROM sig s LEFT JOIN r f ON f.symbol = s.symbol AND f.pidx = s.pidx + 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pidx ORDER BY past DESC, symbol ASC) AS rk,
                  count(*) OVER (PARTITION BY pidx) AS nq FROM sigf)
"""


def _curve(sizes, cost: float, floor: bool, label: str = "") -> str:
    ns = ", ".join(f"({n})" for n in sizes)
    cum = "sum(ret) OVER (PARTITION BY n ORDER BY pidx ROWS UNBOUNDED PRECEDING)"
    cum = f"greatest({cum}, -1.0)" if floor else cum
    return f"""
sizes AS (SELECT * FROM (VALUES {ns}) v(n)),
picks AS (
    SELECT s.n, k.pidx, sum(CASE WHEN k.future IS NULL THEN 0.0 ELSE (k.future - ln(1 + {cost})) / s.n END) AS ret
    FROM ranked k JOIN sizes s ON k.rk <= s.n AND k.nq >= s.n GROUP BY s.n, k.pidx
),
curve AS (
    SELECT {label} s.n::INTEGER AS n, c.pidx, c.period AS ts, coalesce(p.ret, 0.0) AS ret
    FROM cal c CROSS JOIN sizes s LEFT JOIN picks p ON p.pidx = c.pidx AND p.n = s.n
),
curved AS (SELECT *, {cum} AS cum_ret FROM curve)
"""


def backtest_sql(timeframe: str, sizes, cost: float = 0.002, floor: bool = True) -> str:
    """The momentum backtest over ``sizes`` at one timeframe: (timeframe, n, ts, ret, cum_ret)."""
    return f"""
WITH {_WEEKDAY_CLEAN}, {_period_panel(timeframe)}, {_SIGNALS}, {_curve(sizes, cost, floor)}
SELECT '{timeframe}' AS timeframe, n, ts, ret, cum_ret FROM curved
"""


MOMENTUM_BACKTEST_SQL = f"SELECT ts, ret, cum_ret FROM ({backtest_sql('D', [50])})"

TOP_N_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({backtest_sql(tf, range(10, 101, 5))})" for tf in ("D", "W", "M"))

LOOKBACK_SWEEP_SQL = f"""
WITH {_WEEKDAY_CLEAN}, {_period_panel("M")},
ks AS (SELECT * FROM (VALUES (1), (3), (6), (12)) v(k)),
fac AS (SELECT ks.k, a.symbol, a.pidx + 1 AS pidx, ln(a.q) - ln(b.q) AS past
        FROM qi a CROSS JOIN ks JOIN qi b ON b.symbol = a.symbol AND b.pidx = a.pidx - ks.k),
sig AS (SELECT * FROM fac WHERE past > 0 AND pidx IN (SELECT pidx FROM cal)),
sigf AS (SELECT s.*, f.r AS future FROM sig s LEFT JOIN r f ON f.symbol = s.symbol AND f.pidx = s.pidx + 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k, pidx ORDER BY past DESC, symbol ASC) AS rk,
                  count(*) OVER (PARTITION BY k, pidx) AS nq FROM sigf),
sizes AS (SELECT * FROM (VALUES (10), (20), (50), (100)) v(n)),
picks AS (SELECT k.k, s.n, k.pidx, sum(CASE WHEN k.future IS NULL THEN 0.0 ELSE k.future / s.n END) AS ret
          FROM ranked k JOIN sizes s ON k.rk <= s.n AND k.nq >= s.n GROUP BY k.k, s.n, k.pidx),
curve AS (SELECT ks.k, s.n, c.pidx, c.period AS ts, coalesce(p.ret, 0.0) AS ret
          FROM cal c CROSS JOIN ks CROSS JOIN sizes s
          LEFT JOIN picks p ON p.pidx = c.pidx AND p.k = ks.k AND p.n = s.n)
SELECT k::INTEGER AS lookback, n::INTEGER AS n, ts, ret,
       sum(ret) OVER (PARTITION BY k, n ORDER BY pidx ROWS UNBOUNDED PRECEDING) AS cum_ret
FROM curve
"""

_MONTHLY_VOL = """
vol AS (SELECT last_day(day) AS ts, last(vol_portfolio ORDER BY day) AS vol FROM market_volatility
        WHERE isodow(day) <= 5 AND vol_portfolio IS NOT NULL AND NOT isnan(vol_portfolio) GROUP BY 1)
"""

STRATEGY_VS_VOLATILITY_SQL = f"""
WITH {_WEEKDAY_CLEAN}, {_period_panel("M")}, {_SIGNALS}, {_curve(range(10, 101, 5), 0.002, True)},
{_MONTHLY_VOL},
pairs AS (SELECT c.n, c.ret, v.vol FROM curved c JOIN vol v USING (ts) WHERE c.ret <> 0)
SELECT 'M' AS timeframe, s.n::INTEGER AS n, count(p.ret)::BIGINT AS n_pairs,
       CASE WHEN count(p.ret) >= 2 AND stddev_samp(p.ret) > 0 AND stddev_samp(p.vol) > 0 THEN corr(p.ret, p.vol) END
           AS correlation
FROM sizes s LEFT JOIN pairs p USING (n) GROUP BY s.n
"""

ZSCORE_SQL = f"""
WITH {_WEEKDAY_CLEAN}, {_period_panel("M")}, {_SIGNALS}, {_curve([50], 0.002, True)},
{_MONTHLY_VOL},
pairs AS (SELECT c.ts, c.ret, v.vol FROM curved c JOIN vol v USING (ts) WHERE c.ret <> 0)
SELECT ts, ret, vol,
       CASE WHEN stddev_pop(ret) OVER () <> 0 THEN (ret - avg(ret) OVER ()) / stddev_pop(ret) OVER () END AS z_ret,
       CASE WHEN stddev_pop(vol) OVER () <> 0 THEN (vol - avg(vol) OVER ()) / stddev_pop(vol) OVER () END AS z_vol
FROM pairs
"""

_DAILY_PICKS = f"""
WITH {_WEEKDAY_CLEAN}, {_period_panel("D", crop=False)}, {_SIGNALS},
chosen AS (SELECT k.*, c.period FROM ranked k JOIN cal c USING (pidx) WHERE k.nq >= 20 AND k.rk <= 20)
"""

TOP_N_SIGNALS_SQL = f"{_DAILY_PICKS} SELECT period AS ts, symbol, rk::INTEGER AS rank, past FROM chosen"

POSITION_RETURNS_SQL = f"""{_DAILY_PICKS}
SELECT period AS ts, symbol, future,
       CASE WHEN future IS NULL THEN 0.0 ELSE (future - ln(1 + 0.002)) / 20 END AS position_return
FROM chosen
"""

LATEST_PICKS_SQL = f"""{_DAILY_PICKS}
SELECT period AS ts, symbol, rk::INTEGER AS rank FROM chosen WHERE pidx = (SELECT max(pidx) FROM cal)
"""

MOST_SELECTED_SQL = f"""{_DAILY_PICKS},
counts AS (SELECT symbol, count(*)::BIGINT AS times_picked FROM chosen GROUP BY symbol)
SELECT row_number() OVER (ORDER BY times_picked DESC, symbol ASC)::INTEGER AS place, symbol, times_picked
FROM counts ORDER BY times_picked DESC, symbol ASC LIMIT 20
"""

# Reference SQL per job name.
INTRADAY_CANDLES_SQL = """
WITH parsed AS (
    SELECT msg_id, json_extract_string(j, '$.productName') AS symbol, TRY_CAST(json_extract(j, '$.quote') AS DOUBLE) AS quote,
           TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) AS ms
    FROM (SELECT msg_id, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM quote_feed)
),
once AS (SELECT symbol, ms, arg_min(quote, msg_id) AS quote FROM parsed
         WHERE quote > 0 AND symbol IS NOT NULL AND ms IS NOT NULL GROUP BY symbol, ms),
widths AS (SELECT * FROM (VALUES ('1m', 1), ('5m', 5), ('15m', 15), ('30m', 30), ('1h', 60), ('4h', 240), ('1d', 1440)) AS w(resolution, minutes))
SELECT symbol, resolution, make_timestamp(CAST(ms // (60000 * minutes) * 60000000 * minutes AS BIGINT)) AS ts,
       arg_min(quote, ms) AS open, max(quote) AS high, min(quote) AS low, arg_max(quote, ms) AS close, count(*) AS n
FROM once, widths GROUP BY ALL
"""

# --------------------------------------------------------------------------
# Watchlists, order triggers, lookups and correlations
# --------------------------------------------------------------------------

TRIGGER_CONDITIONAL_ORDERS_SQL = f"""
WITH msgs AS ({STREAM_MESSAGES_SQL}),
current AS (
    SELECT DISTINCT ON (order_id) * FROM investor_orders ORDER BY order_id, updated_ts DESC
)
SELECT order_id, account_id, o.symbol, min(msg_id) AS msg_id, arg_min(m.quote, msg_id) AS quote, arg_min(m.ts, msg_id) AS ts
FROM current o JOIN msgs m ON o.symbol = m.symbol AND m.ts >= o.created_ts AND m.quote > 0 AND NOT isnan(o.quote)
     AND ((type = 'LESS_THAN_EQUAL' AND m.quote <= o.quote) OR (type = 'GREATER_THAN_EQUAL' AND m.quote >= o.quote))
WHERE kind = 'CONDITIONAL' AND status = 'PENDING'
GROUP BY order_id, account_id, o.symbol
"""

BOARD_HISTORY_SQL = f"""
WITH msgs AS ({STREAM_MESSAGES_SQL}),
watched AS (SELECT DISTINCT account_id, symbol FROM investor_trades WHERE status = 'OPEN'),
seen AS (SELECT account_id, msg_id, symbol, ts FROM watched JOIN msgs USING (symbol)),
boards AS (
    SELECT s.account_id, s.msg_id, s.symbol, s.ts, w.symbol AS name, arg_max(m.quote, (m.ts, m.msg_id)) AS quote
    FROM seen s JOIN watched w ON s.account_id = w.account_id
    LEFT JOIN msgs m ON m.symbol = w.symbol AND m.msg_id <= s.msg_id AND m.quote IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, msg_id, symbol, ts, list(quote ORDER BY name) AS quotes FROM boards GROUP BY ALL
"""

LOOKUP_BY_ID_SQL = """
WITH current AS (SELECT DISTINCT ON (order_id) * FROM investor_orders ORDER BY order_id, updated_ts DESC),
records AS (
    SELECT account_id, 'TRADE' AS kind, trade_id AS id, symbol, status, amount FROM investor_trades
    UNION ALL SELECT account_id, CASE kind WHEN 'MARKET' THEN 'ORDER' ELSE kind END, order_id, symbol, status, amount FROM current
),
asked AS (
    SELECT account_id, 'TRADE' AS kind, trade_id AS id FROM investor_trades
    UNION SELECT account_id, 'ORDER', order_id FROM investor_trades
    UNION SELECT account_id, 'CONDITIONAL', order_id FROM investor_trades
)
SELECT a.account_id, a.kind, a.id, r.id IS NOT NULL AS found, symbol, status, amount
FROM asked a LEFT JOIN records r ON a.account_id = r.account_id AND a.kind = r.kind AND a.id = r.id
"""

ACCOUNT_PROFIT_SQL = f"""
WITH live AS (SELECT symbol, arg_max(quote, (ts, msg_id)) AS live FROM ({STREAM_MESSAGES_SQL}) WHERE quote > 0 GROUP BY symbol),
priced AS (
    SELECT *, CASE status WHEN 'OPEN' THEN live ELSE close_quote END AS q FROM investor_trades LEFT JOIN live USING (symbol)
),
profits AS (
    SELECT *, CASE WHEN q > 0 AND NOT isnan(q) AND open_quote > 0 AND NOT isnan(open_quote) AND NOT isnan(amount)
                   THEN amount * (q / open_quote - 1) END AS profit FROM priced
)
SELECT account_id, count(*) FILTER (status = 'OPEN') AS n_open, coalesce(sum(profit) FILTER (status = 'OPEN'), 0) AS open_profit,
       count(*) FILTER (status = 'CLOSED') AS n_closed, coalesce(sum(profit) FILTER (status = 'CLOSED'), 0) AS closed_profit,
       count(*) FILTER (profit IS NULL) AS n_unpriced
FROM profits GROUP BY account_id
"""

PAIR_CORRELATIONS_SQL = """
WITH clean AS (
    SELECT symbol, ts, CASE WHEN min(quote) = max(quote) AND NOT isnan(max(quote)) AND max(quote) > 0 THEN max(quote) END AS quote
    FROM daily_quotes WHERE isodow(ts) < 6 GROUP BY symbol, ts
),
days AS (SELECT ts, row_number() OVER (ORDER BY ts) AS idx FROM (SELECT DISTINCT ts FROM clean)),
q AS (SELECT symbol, idx, quote FROM clean JOIN days USING (ts) WHERE quote IS NOT NULL),
r AS (SELECT a.symbol, a.idx, ln(a.quote) - ln(b.quote) AS r FROM q a JOIN q b ON a.symbol = b.symbol AND a.idx = b.idx + 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.idx = b.idx AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 60
"""

SCORE_RETURN_STUDY_SQL = """
WITH scores AS (
    SELECT DISTINCT *, (CAST(epoch_ms(eod_ms) AS DATE) + CAST((12 - isodow(epoch_ms(eod_ms))) % 7 AS INTEGER)) AS week FROM score_history
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY symbol, week ORDER BY eod_ms DESC) AS k, count(*) OVER (PARTITION BY symbol, week, eod_ms) AS n FROM scores
),
latest AS (SELECT * FROM ranked WHERE k = 1 AND n = 1),
named AS (
    SELECT symbol, week, 'Dp' AS attribute, dp AS score FROM latest
    UNION ALL
    SELECT symbol, week, unnest(['Ex', 'Mc', 'Rs', 'Ra', 'Os', 'Cs', 'Rp', 'Rm', 'Dc', 'La', 'Pf', 'Cp', 'Ds']), unnest(list_resize(scores, 13)) FROM latest
),
clean AS (
    SELECT symbol, ts, min(quote) AS quote FROM daily_quotes GROUP BY symbol, ts
    HAVING min(quote) = max(quote) AND NOT isnan(max(quote)) AND max(quote) > 0
),
weekly AS (
    SELECT symbol, CAST(ts AS DATE) + CAST((12 - isodow(ts)) % 7 AS INTEGER) AS week, arg_max(quote, ts) AS q FROM clean GROUP BY ALL
),
returns AS (SELECT a.symbol, a.week, ln(b.q) - ln(a.q) AS ret FROM weekly a JOIN weekly b ON a.symbol = b.symbol AND b.week = a.week + 7)
SELECT attribute, week AS ts, count(*) AS n,
       CASE WHEN count(*) >= 3 AND min(score) < max(score) AND min(ret) < max(ret) THEN corr(score, ret) END AS correlation
FROM named JOIN returns USING (symbol, week) WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY attribute, week
"""

BY_QUERY: dict[str, str] = {
    "lookup_by_id": LOOKUP_BY_ID_SQL,
    "account_profit": ACCOUNT_PROFIT_SQL,
    "pair_correlations": PAIR_CORRELATIONS_SQL,
    "score_return_study": SCORE_RETURN_STUDY_SQL,
    "align_panel": ALIGN_PANEL_SQL,
    "log_returns": LOG_RETURNS_SQL,
    "simple_returns": SIMPLE_RETURNS_SQL,
    "cumulative_returns": CUMULATIVE_RETURNS_SQL,
    "total_returns": TOTAL_RETURNS_SQL,
    "resample_last": RESAMPLE_LAST_SQL,
    "quote_candles": QUOTE_CANDLES_SQL,
    "last_n": LAST_N_SQL,
    "business_days": BUSINESS_DAYS_SQL,
    "time_range": TIME_RANGE_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "rate_of_change": RATE_OF_CHANGE_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "universe_refresh": UNIVERSE_REFRESH_SQL,
    "universe_counts": UNIVERSE_COUNTS_SQL,
    "screen": SCREEN_SQL,
    "ranked_page": RANKED_PAGE_SQL,
    "latest_order_status": LATEST_ORDER_STATUS_SQL,
    "open_positions": OPEN_POSITIONS_SQL,
    "investor_account_report": INVESTOR_ACCOUNT_REPORT_SQL,
    "order_divergence_rows": ORDER_DIVERGENCE_ROWS_SQL,
    "median_latency": MEDIAN_LATENCY_SQL,
    "return_divergence": RETURN_DIVERGENCE_SQL,
    "daily_fixed_divergence": DAILY_FIXED_DIVERGENCE_SQL,
    "load_score_history": LOAD_SCORE_HISTORY_SQL,
    "compounded_returns": COMPOUNDED_RETURNS_SQL,
    "shifted_returns": SHIFTED_RETURNS_SQL,
    "momentum_factor": MOMENTUM_FACTOR_SQL,
    "common_dates": COMMON_DATES_SQL,
    "trailing_range": TRAILING_RANGE_SQL,
    "universe_by_status": UNIVERSE_BY_STATUS_SQL,
    "search_symbols": SEARCH_SYMBOLS_SQL,
    "split_symbol": SPLIT_SYMBOL_SQL,
    "screen_members": SCREEN_MEMBERS_SQL,
    "screen_dashboard": SCREEN_DASHBOARD_SQL,
    "screen_intersect": SCREEN_INTERSECT_SQL,
    "order_page": ORDER_PAGE_SQL,
    "orders_by_status": ORDERS_BY_STATUS_SQL,
    "trades_by_status": TRADES_BY_STATUS_SQL,
    "account_lookup": ACCOUNT_LOOKUP_SQL,
    "load_orders": LOAD_ORDERS_SQL,
    "median_divergence": MEDIAN_DIVERGENCE_SQL,
    "execution_feed_report": EXECUTION_FEED_REPORT_SQL,
    "monthly_divergence": MONTHLY_DIVERGENCE_SQL,
    "daily_real_divergence": DAILY_REAL_DIVERGENCE_SQL,
    "volatility_ratio": VOLATILITY_RATIO_SQL,
    "quote_snapshot": QUOTE_SNAPSHOT_SQL,
    "scan_analytics": SCAN_ANALYTICS_SQL,
    "momentum_backtest": MOMENTUM_BACKTEST_SQL,
    "top_n_sweep": TOP_N_SWEEP_SQL,
    "lookback_sweep": LOOKBACK_SWEEP_SQL,
    "strategy_vs_volatility": STRATEGY_VS_VOLATILITY_SQL,
    "zscore": ZSCORE_SQL,
    "top_n_signals": TOP_N_SIGNALS_SQL,
    "position_returns": POSITION_RETURNS_SQL,
    "latest_picks": LATEST_PICKS_SQL,
    "most_selected": MOST_SELECTED_SQL,
}

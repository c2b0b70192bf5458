"""Trade-tick jobs: barrier-label audit, gap filling and the batch ten-tick signal."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.operators import labels, ticks
from candlewick.operators import ticks as ticks_mod
from candlewick.operators.bars import TICK_SERIES, fill_gaps, forward_fill, tick_series
from candlewick.sources.tables import read_table

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size"]


def barrier_label_audit(spark, tables_dir, length: int = 60, horizon: int = 30, pt: float = 2.0, sl: float = 2.0):
    """Per symbol, the share of tick entries ending at profit, stop-loss or timeout.

    Ticks are deduplicated by ``tick_id`` and ordered by ``(ts, tick_id)``;
    missing prices are filled forward, then back, then with 0.
    """
    s = tick_series(read_table(spark, tables_dir, "trade_ticks", TICK_COLUMNS))
    s = fill_gaps(s, TICK_SERIES, ["price"])
    rows = labels.barrier_rows(s, TICK_SERIES, price="price", length=length, horizon=horizon, pt=pt, sl=sl)
    return labels.label_distribution(rows, TICK_SERIES).select(
        "symbol", "samples", "timeout", "profit", "stop_loss", "timeout_pct", "profit_pct", "stop_loss_pct",
        "imbalanced")


def fill_tick_gaps(spark, tables_dir):
    """Missing prices and sizes: carried forward, else back from the first value, else 0."""
    s = tick_series(read_table(spark, tables_dir, "trade_ticks", TICK_COLUMNS))
    return fill_gaps(s, TICK_SERIES, ["price", "size"]).select("tick_id", "symbol", "ts", "price", "size")


def forward_fill_ticks(spark, tables_dir):
    """Missing prices and sizes carried forward; leading gaps stay empty."""
    s = tick_series(read_table(spark, tables_dir, "trade_ticks", TICK_COLUMNS))
    return forward_fill(s, TICK_SERIES, ["price", "size"]).select("tick_id", "symbol", "ts", "price", "size")


def tick_signals_batch(spark, tables_dir):
    """Ten-tick BUY/SELL blocks over deduplicated ticks in trade-time order."""
    s = tick_series(read_table(spark, tables_dir, "trade_ticks", TICK_COLUMNS), drop_null_price=True)
    return ticks.ten_tick_signals(s).select("symbol", "window_no", "first_ts", "last_ts", "last_price",
                                            "mean_price", "action")


def arrival_signals(ticks):
    """Batch form of the streamed signal: every delivery with a price, in
    arrival order ``(received_at, tick_id)``, cut into blocks of ten."""
    from candlewick.operators.series import ordinal

    t = ticks.filter(F.col("price").isNotNull()).select("tick_id", "symbol", "ts", "received_at", "price")
    s = ordinal(t, TICK_SERIES, ["received_at", "tick_id"], time_col="received_at", bucket="hour")
    return ticks_mod.ten_tick_signals(s)


def candles_from_ticks(spark, tables_dir):
    """Hourly and daily candles per symbol, ready for the candle table."""
    return ticks.candles_from_ticks(read_table(spark, tables_dir, "trade_ticks", TICK_COLUMNS))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL (DuckDB dialect) over the ``trade_ticks`` table stating what the jobs above return; tests
# run them beside the jobs and compare.

TICK_SERIES_CTE = """
WITH ticks AS (
    SELECT DISTINCT tick_id, symbol, ts, price, size FROM trade_ticks),
series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS r,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM ticks)
"""

FORWARD_FILL_TICKS_SQL = TICK_SERIES_CTE + """
SELECT tick_id, symbol, ts,
       coalesce(price, last_value(price IGNORE NULLS) OVER w) AS price,
       coalesce(size, last_value(size IGNORE NULLS) OVER w) AS size
FROM series
WINDOW w AS (PARTITION BY symbol ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FILL_TICK_GAPS_SQL = TICK_SERIES_CTE + """
SELECT tick_id, symbol, ts,
       coalesce(price, last_value(price IGNORE NULLS) OVER w, first_value(price IGNORE NULLS) OVER whole, 0)
         AS price,
       coalesce(size, last_value(size IGNORE NULLS) OVER w, first_value(size IGNORE NULLS) OVER whole, 0) AS size
FROM series
WINDOW w AS (PARTITION BY symbol ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (PARTITION BY symbol ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

# Prices are compared as the decimals they are written as (a double's text form), so a block whose
# last price equals its mean is SELL however the doubles round.
TICK_SIGNALS_BATCH_SQL = """
WITH ticks AS (
    SELECT DISTINCT tick_id, symbol, ts, price FROM trade_ticks WHERE price IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS r FROM ticks),
blocks AS (
    SELECT symbol, r // 10 AS window_no, count(*) AS ticks_in_block,
           arg_min(ts, r) AS first_ts, arg_max(ts, r) AS last_ts, arg_max(price, r) AS last_price,
           sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 12))) AS price_sum
    FROM numbered GROUP BY symbol, r // 10)
SELECT symbol, window_no, first_ts, last_ts, last_price, CAST(price_sum / 10 AS DOUBLE) AS mean_price,
       CASE WHEN CAST(CAST(last_price AS VARCHAR) AS DECIMAL(38, 12)) * 10 > price_sum THEN 'BUY' ELSE 'SELL' END
         AS action
FROM blocks
WHERE ticks_in_block = 10
"""

BARRIER_LABEL_AUDIT_SQL = TICK_SERIES_CTE + """
, filled AS (
    SELECT symbol, r, n,
           coalesce(price, last_value(price IGNORE NULLS) OVER w, first_value(price IGNORE NULLS) OVER whole, 0) AS p
    FROM series
    WINDOW w AS (PARTITION BY symbol ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY symbol ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
returns AS (
    SELECT *, CASE WHEN lag(p) OVER w <> 0 THEN p / lag(p) OVER w - 1 END AS ret
    FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY r)),
vols AS (
    SELECT *, CASE WHEN count(ret) OVER f = 100 THEN stddev_samp(ret) OVER f ELSE 0 END AS vol
    FROM returns WINDOW f AS (PARTITION BY symbol ORDER BY r ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)),
anchors AS (
    SELECT *, p * (1 + CASE WHEN vol = 0 THEN 0.0001 ELSE vol END * CAST(2 AS DOUBLE)) AS upper,
              p * (1 - CASE WHEN vol = 0 THEN 0.0001 ELSE vol END * CAST(2 AS DOUBLE)) AS lower
    FROM vols WHERE r >= 59 AND r <= n - 32),
hits AS (
    SELECT a.symbol, a.r,
           min(CASE WHEN f.p >= a.upper THEN f.r END) AS up_at,
           min(CASE WHEN f.p <= a.lower THEN f.r END) AS down_at
    FROM anchors a JOIN filled f ON f.symbol = a.symbol AND f.r BETWEEN a.r + 1 AND a.r + 30
    GROUP BY a.symbol, a.r),
labels AS (
    SELECT symbol, CASE WHEN up_at IS NOT NULL AND (down_at IS NULL OR up_at < down_at) THEN 1
                        WHEN down_at IS NOT NULL THEN 2 ELSE 0 END AS label
    FROM hits),
counts AS (
    SELECT s.symbol, count(l.label) AS samples, count_if(l.label = 0) AS timeout, count_if(l.label = 1) AS profit,
           count_if(l.label = 2) AS stop_loss
    FROM (SELECT DISTINCT symbol FROM series) s LEFT JOIN labels l USING (symbol)
    GROUP BY s.symbol)
SELECT symbol, samples, timeout, profit, stop_loss,
       CASE WHEN samples > 0 THEN 100.0 * timeout / samples END AS timeout_pct,
       CASE WHEN samples > 0 THEN 100.0 * profit / samples END AS profit_pct,
       CASE WHEN samples > 0 THEN 100.0 * stop_loss / samples END AS stop_loss_pct,
       coalesce(samples > 0 AND 100.0 * timeout / samples > 60, false) AS imbalanced
FROM counts
"""

CANDLES_FROM_TICKS_SQL = """
WITH trades AS (
    SELECT DISTINCT tick_id, symbol, ts, price, size FROM trade_ticks WHERE price > 0),
placed AS (
    SELECT *, '1h' AS timeframe, date_trunc('hour', ts) AS period FROM trades
    UNION ALL
    SELECT *, '1d', date_trunc('day', ts) FROM trades)
SELECT symbol, timeframe, CAST(period AS TIMESTAMP) AS ts, arg_min(price, (ts, tick_id)) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, (ts, tick_id)) AS close_price,
       sum(coalesce(size, 0)) AS volume, count(*) AS trades
FROM placed
GROUP BY symbol, timeframe, period
"""

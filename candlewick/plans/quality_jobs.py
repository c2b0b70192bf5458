"""Declared-rule reports for the candle table and the trade log."""

from __future__ import annotations

from candlewick.operators import quality
from candlewick.sources.tables import read_table


def candle_constraint_report(spark, tables_dir):
    """Stored candles breaking each declared rule of the candle table."""
    return quality.candle_constraints(read_table(spark, tables_dir, "candles"))


def trade_log_constraint_report(spark, tables_dir):
    """Trade-log rows breaking each declared rule of the trade table."""
    return quality.trade_log_constraints(read_table(spark, tables_dir, "trade_log"))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL (DuckDB dialect) stating what the reports above return; tests run them beside the jobs.

CANDLE_CONSTRAINT_REPORT_SQL = """
WITH repeated AS (
    SELECT symbol, timeframe, ts, count(*) AS copies
    FROM candles WHERE symbol IS NOT NULL AND timeframe IS NOT NULL AND ts IS NOT NULL
    GROUP BY symbol, timeframe, ts HAVING count(*) > 1)
SELECT 'not_null' AS rule, 'candle_id' AS "column", count_if(candle_id IS NULL) AS violations FROM candles
UNION ALL SELECT 'not_null', 'symbol', count_if(symbol IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'ts', count_if(ts IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'timeframe', count_if(timeframe IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'open_price', count_if(open_price IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'high_price', count_if(high_price IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'low_price', count_if(low_price IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'close_price', count_if(close_price IS NULL) FROM candles
UNION ALL SELECT 'not_null', 'volume', count_if(volume IS NULL) FROM candles
UNION ALL SELECT 'max_length', 'timeframe', count_if(length(timeframe) > 10) FROM candles
UNION ALL SELECT 'unique', 'symbol,timeframe,ts', CAST(coalesce(sum(copies), 0) AS BIGINT) FROM repeated
"""

TRADE_LOG_CONSTRAINT_REPORT_SQL = """
WITH repeated AS (
    SELECT trade_id, count(*) AS copies FROM trade_log WHERE trade_id IS NOT NULL
    GROUP BY trade_id HAVING count(*) > 1)
SELECT 'not_null' AS rule, 'log_id' AS "column", count_if(log_id IS NULL) AS violations FROM trade_log
UNION ALL SELECT 'not_null', 'trade_id', count_if(trade_id IS NULL) FROM trade_log
UNION ALL SELECT 'not_null', 'ts', count_if(ts IS NULL) FROM trade_log
UNION ALL SELECT 'not_null', 'action', count_if(action IS NULL) FROM trade_log
UNION ALL SELECT 'not_null', 'price', count_if(price IS NULL) FROM trade_log
UNION ALL SELECT 'not_null', 'size', count_if(size IS NULL) FROM trade_log
UNION ALL SELECT 'not_null', 'confidence_score', count_if(confidence_score IS NULL) FROM trade_log
UNION ALL SELECT 'max_length', 'trade_id', count_if(length(trade_id) > 50) FROM trade_log
UNION ALL SELECT 'max_length', 'action', count_if(length(action) > 10) FROM trade_log
UNION ALL SELECT 'max_length', 'regime', count_if(length(regime) > 20) FROM trade_log
UNION ALL SELECT 'unique', 'trade_id', CAST(coalesce(sum(copies), 0) AS BIGINT) FROM repeated
"""

"""Forecast jobs: per-row signals, newest-bar signals and error reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.operators import forecasts as fc
from candlewick.operators.portfolio import backtest, direction_signal as _direction, threshold_signal as _threshold
from candlewick.sources.tables import read_table


def _forecasts(spark, tables_dir):
    return read_table(spark, tables_dir, "forecasts")


def direction_signal(spark, tables_dir):
    """BUY or SELL from the sign of each forecast's expected move."""
    f = _forecasts(spark, tables_dir)
    move, signal = _direction(F.col("predicted_price"), F.col("current_price"))
    return f.select("forecast_id", "model", "symbol", "ts", move.alias("move"), signal.alias("signal"))


def threshold_signal(spark, tables_dir, band: float = 0.005):
    """BUY, SELL or HOLD from a band of ``band`` around the current price."""
    f = _forecasts(spark, tables_dir)
    pct = F.try_divide(F.col("predicted_price") - F.col("current_price"), F.col("current_price")) * 100
    return f.select("forecast_id", "model", "symbol", "ts", pct.alias("expected_pct"),
                    _threshold(F.col("predicted_price"), F.col("current_price"), band).alias("signal"))


def latest_forecast_signals(spark, tables_dir, band: float = 0.005):
    """Each model's forecast for its newest bar, with a banded signal."""
    f = fc.newest_forecast(_forecasts(spark, tables_dir))
    return f.select("model", "symbol", "ts", "current_price", "predicted_price",
                    _threshold(F.col("predicted_price"), F.col("current_price"), band).alias("signal"))


def forecast_error_report(spark, tables_dir):
    """Squared and absolute error and direction hit rate against the next bar's price."""
    return fc.forecast_errors(_forecasts(spark, tables_dir)).select("model", "n", "mse", "mae", "hit_rate")


def regression_loss(spark, tables_dir, batch_size: int = 2048):
    """Plain and batch-mean squared error of each model against the next bar's price."""
    return fc.regression_loss(_forecasts(spark, tables_dir), batch_size)


def backtest_forecasts(spark, tables_dir):
    """Trades, final net worth and worst drawdown of following each model's forecasts."""
    return backtest(_forecasts(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL (DuckDB dialect) over the ``forecasts`` table stating what the jobs above return; tests run
# them beside the jobs and compare.  Band tests compare the prices as the decimals they are written as.

DIRECTION_SIGNAL_SQL = """
SELECT forecast_id, model, symbol, ts, predicted_price - current_price AS move,
       CASE WHEN predicted_price IS NULL THEN NULL
            WHEN predicted_price - current_price > 0 THEN 'BUY' ELSE 'SELL' END AS signal
FROM forecasts
"""

THRESHOLD_SIGNAL_SQL = """
WITH exact AS (
    SELECT *, CAST(CAST(predicted_price AS VARCHAR) AS DECIMAL(38, 10)) AS p,
              CAST(CAST(current_price AS VARCHAR) AS DECIMAL(38, 10)) AS c
    FROM forecasts)
SELECT forecast_id, model, symbol, ts, (predicted_price - current_price) / current_price * 100 AS expected_pct,
       CASE WHEN predicted_price IS NULL THEN NULL
            WHEN p > c * 1.005 THEN 'BUY'
            WHEN p < c * 0.995 THEN 'SELL'
            ELSE 'HOLD' END AS signal
FROM exact
"""

LATEST_FORECAST_SIGNALS_SQL = """
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts DESC, scored_at DESC, forecast_id DESC) AS rn
        FROM forecasts)
    WHERE rn = 1)
SELECT model, symbol, ts, current_price, predicted_price,
       CASE WHEN predicted_price IS NULL THEN NULL
            WHEN CAST(CAST(predicted_price AS VARCHAR) AS DECIMAL(38, 10))
                 > CAST(CAST(current_price AS VARCHAR) AS DECIMAL(38, 10)) * 1.005 THEN 'BUY'
            WHEN CAST(CAST(predicted_price AS VARCHAR) AS DECIMAL(38, 10))
                 < CAST(CAST(current_price AS VARCHAR) AS DECIMAL(38, 10)) * 0.995 THEN 'SELL'
            ELSE 'HOLD' END AS signal
FROM newest
"""

SCORED_FORECASTS_CTE = """
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model, ts ORDER BY scored_at DESC, forecast_id DESC) AS rn
        FROM forecasts)
    WHERE rn = 1),
paired AS (
    SELECT *, lead(current_price) OVER (PARTITION BY model ORDER BY ts) AS actual FROM kept),
used AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts) - 1 AS k
    FROM paired WHERE predicted_price IS NOT NULL AND actual IS NOT NULL),
models AS (
    SELECT DISTINCT model FROM forecasts)
"""

FORECAST_ERROR_REPORT_SQL = SCORED_FORECASTS_CTE + """
SELECT m.model, count(u.model) AS n,
       avg((u.predicted_price - u.actual) * (u.predicted_price - u.actual)) AS mse,
       avg(abs(u.predicted_price - u.actual)) AS mae,
       avg(CASE WHEN (u.predicted_price - u.current_price > 0) = (u.actual - u.current_price > 0) THEN 1.0
                ELSE 0.0 END) AS hit_rate
FROM models m LEFT JOIN used u USING (model)
GROUP BY m.model
"""

REGRESSION_LOSS_SQL = SCORED_FORECASTS_CTE + """
, batches AS (
    SELECT model, k // 2048 AS batch, avg((predicted_price - actual) * (predicted_price - actual)) AS batch_mse
    FROM used GROUP BY model, k // 2048),
totals AS (
    SELECT model, count(*) AS n, avg((predicted_price - actual) * (predicted_price - actual)) AS mse
    FROM used GROUP BY model)
SELECT m.model, coalesce(t.n, 0) AS n, t.mse, (SELECT avg(b.batch_mse) FROM batches b WHERE b.model = m.model)
       AS batched_mse
FROM models m LEFT JOIN totals t USING (model)
"""

BACKTEST_FORECASTS_SQL = """
WITH exact AS (
    SELECT *, CAST(CAST(predicted_price AS VARCHAR) AS DECIMAL(38, 10)) AS f,
              CAST(CAST(current_price AS VARCHAR) AS DECIMAL(38, 10)) AS c
    FROM (SELECT *, row_number() OVER (PARTITION BY model, symbol, ts ORDER BY scored_at, forecast_id) AS rn FROM forecasts)
    WHERE rn = 1),
held AS (
    SELECT model, symbol, ts, current_price AS p, coalesce(last_value(
               CASE WHEN f > c * 1.005 THEN true WHEN f < c * 0.995 THEN false END IGNORE NULLS) OVER w, false) AS hold
    FROM exact WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)),
steps AS (
    SELECT *, coalesce(lag(hold) OVER w, false) AS was, p - lag(p) OVER w AS step
    FROM held WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)),
worth AS (
    SELECT *, 100000 + coalesce(sum(CASE WHEN was THEN 0.1 * step END) OVER w, 0) AS nw,
           last_value(CASE WHEN hold AND NOT was THEN p END IGNORE NULLS) OVER w AS paid
    FROM steps WINDOW w AS (PARTITION BY model, symbol ORDER BY ts)),
peaks AS (
    SELECT *, greatest(100000, max(nw) OVER (PARTITION BY model, symbol ORDER BY ts)) AS peak FROM worth)
SELECT model, symbol, count(*) AS bars, count(*) FILTER (hold AND NOT was) AS buys, count(*) FILTER (was AND NOT hold) AS sells,
       count(*) FILTER (was AND NOT hold AND p > paid) AS wins, max_by(nw, ts) AS final_nw, max((peak - nw) / peak) AS max_drawdown
FROM peaks
GROUP BY model, symbol
"""

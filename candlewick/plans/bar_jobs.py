"""Candle-series jobs: selection, history checks, chronology, splits, targets,
trend flags, policy features and triple-barrier labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars, labels
from candlewick.operators import indicators as ind
from candlewick.operators.bars import SERIES
from candlewick.operators.series import halo
from candlewick.plans.indicator_jobs import CANDLE_AVERAGES_CTE, CANDLE_COLUMNS, CANDLE_SERIES_CTE, load_series
from candlewick.sources.tables import read_table

KEY_TS = ["symbol", "timeframe", "ts"]


def select_bars(spark: SparkSession, tables_dir: str, symbols: Sequence[str] = ("ORX-USD", "VLT-USD", "BPRZ-USD"),
                timeframe: str = "1h", end: dt.datetime = dt.datetime(2025, 1, 1),
                start: dt.datetime | None = None, days_back: int | None = 400) -> DataFrame:
    """Candles of chosen symbols and timeframe in ``[start, end)`` or the trailing ``days_back``."""
    candles = read_table(spark, tables_dir, "candles", CANDLE_COLUMNS)
    return bars.select_bars(candles, symbols, timeframe, end, start, None if start else days_back)


def require_history(spark, tables_dir, min_rows: int = 200):
    """Every candle of series with at least ``min_rows`` distinct bar times."""
    candles = read_table(spark, tables_dir, "candles", ["candle_id", "symbol", "timeframe", "ts", "close_price"])
    return bars.require_history(candles, min_rows).select("candle_id", "symbol", "timeframe", "ts", "close_price")


def latest_bars(spark, tables_dir, n: int = 60):
    """The newest ``n`` bars of every series, numbered oldest first."""
    candles = read_table(spark, tables_dir, "candles", CANDLE_COLUMNS)
    return bars.latest_bars(bars.candle_series(bars.series_ends(candles, n, newest=True)), n)


def first_bars(spark, tables_dir, n: int = 5):
    """The oldest ``n`` bars of every series."""
    candles = read_table(spark, tables_dir, "candles", CANDLE_COLUMNS)
    return bars.first_bars(bars.candle_series(bars.series_ends(candles, n)), n)


def bar_timeline_summary(spark, tables_dir):
    """Rows, distinct bar times, repeats, first and last bar time per series."""
    candles = read_table(spark, tables_dir, "candles", ["symbol", "timeframe", "ts"])
    return bars.timeline_summary(candles)


def chronological_split(spark, tables_dir, fraction: float = 0.8):
    """First ``floor(fraction * N)`` bars of each series train, the rest validate."""
    s = bars.chronological_split(load_series(spark, tables_dir), fraction)
    return s.select(*KEY_TS, "idx", "split")


def embargo_split(spark, tables_dir, fraction: float = 0.8, embargo: int = 5000):
    """Train, embargo and validation ranges per series."""
    s = bars.embargo_split(load_series(spark, tables_dir), fraction, embargo)
    return s.select(*KEY_TS, "idx", "split")


def next_close_target(spark, tables_dir, steps: int = 1):
    """Each bar's close paired with the close ``steps`` bars later."""
    s = load_series(spark, tables_dir)

    def build(d, w):
        return d.withColumn("target", F.lead("close", steps).over(w))

    out = halo(s, SERIES, build, ahead=steps)
    return out.filter(F.col("idx") < F.col("n") - steps).select(*KEY_TS, "close", "target")


def trend_alignment(spark, tables_dir):
    """Bars whose close and 10/50/200 EMAs are stacked upward with RSI above 50."""
    d = ind.trend_alignment(load_series(spark, tables_dir))
    return d.select(*KEY_TS, "close", "ema10", "ema50", "ema200", "rsi", "aligned")


def policy_features(spark, tables_dir):
    """Bar, EMA 10/50/200, MACD line and histogram, and simple RSI 14."""
    d = ind.policy_features(load_series(spark, tables_dir))
    return d.select(*KEY_TS, "open", "high", "low", "close", "volume", "ema10", "ema50", "ema200", "macd",
                    "macd_hist", "rsi")


def triple_barrier_labels(spark, tables_dir, length: int = 60, horizon: int = 30, pt: float = 2.0, sl: float = 2.0):
    """Profit (1), stop-loss (2) or timeout (0) for every eligible anchor bar."""
    s = load_series(spark, tables_dir)
    out = labels.triple_barrier(s, SERIES, length=length, horizon=horizon, pt=pt, sl=sl)
    return out.select("symbol", "timeframe", "sample_idx", "ts", "upper", "lower", F.col("label").cast("int"))


def barrier_sweep(spark, tables_dir, last_n: int = 500_000):
    """Label shares of four horizon/width profiles on each series' last ``last_n`` bars."""
    out = labels.barrier_sweep(load_series(spark, tables_dir), SERIES, last_n=last_n)
    return out.select("symbol", "timeframe", "horizon", "pt", "sl", "samples", "timeout", "profit", "stop_loss",
                      "timeout_share", "profit_share", "stop_loss_share")


def label_distribution(spark, tables_dir, length: int = 60, horizon: int = 30, pt: float = 2.0, sl: float = 2.0):
    """Per candle series, counts and shares of timeout, profit and stop-loss labels.

    A series is flagged imbalanced when more than 60 percent of its samples
    time out, which says the barriers are too wide for its volatility.
    """
    s = load_series(spark, tables_dir)
    rows = labels.barrier_rows(s, SERIES, length=length, horizon=horizon, pt=pt, sl=sl)
    return labels.label_distribution(rows, SERIES).select(
        "symbol", "timeframe", "samples", "timeout", "profit", "stop_loss", "timeout_pct", "profit_pct",
        "stop_loss_pct", "imbalanced")


def class_weights(spark, tables_dir, fraction: float = 0.8):
    """Balanced label weights over each series' training samples."""
    s = load_series(spark, tables_dir)
    lab = labels.triple_barrier(s, SERIES)
    n_samples = F.greatest(F.col("n") - 90, F.lit(0))
    train = lab.filter(F.col("sample_idx") < F.floor(F.lit(fraction) * n_samples))
    out = labels.class_weights(train, SERIES)
    return out.select("symbol", "timeframe", F.col("label").cast("int"), "count", "weight")


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL (DuckDB dialect) over the ``candles`` table stating what the jobs above return; tests run
# them beside the jobs and compare.

BAR_TIMELINE_SUMMARY_SQL = """
SELECT symbol, timeframe, count(*) AS rows, count(DISTINCT ts) AS bars, count(*) - count(DISTINCT ts) AS repeated,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM candles
GROUP BY symbol, timeframe
"""

REQUIRE_HISTORY_SQL = """
WITH lengths AS (
    SELECT symbol, timeframe FROM candles GROUP BY symbol, timeframe HAVING count(DISTINCT ts) >= 200)
SELECT c.candle_id, c.symbol, c.timeframe, c.ts, c.close_price
FROM candles c
WHERE EXISTS (SELECT 1 FROM lengths l WHERE l.symbol = c.symbol AND l.timeframe = c.timeframe)
"""

LATEST_BARS_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, idx - greatest(n - 60, 0) AS pos, ts, candle_id, close_price AS close
FROM series
WHERE idx >= n - 60
"""

FIRST_BARS_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, idx AS pos, ts, candle_id, close_price AS close
FROM series
WHERE idx < 5
"""

CHRONOLOGICAL_SPLIT_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts, idx, CASE WHEN idx < floor(0.8 * n) THEN 'train' ELSE 'validate' END AS split
FROM series
"""

EMBARGO_SPLIT_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts, idx,
       CASE WHEN idx < floor(0.8 * n) THEN 'train'
            WHEN idx < floor(0.8 * n) + 5000 THEN 'embargo'
            ELSE 'validate' END AS split
FROM series
"""

NEXT_CLOSE_TARGET_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts, close, target FROM (
    SELECT symbol, timeframe, ts, idx, n, close_price AS close,
           lead(close_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx) AS target
    FROM series)
WHERE idx < n - 1
"""

TREND_ALIGNMENT_SQL = CANDLE_AVERAGES_CTE + """
, moves AS (
    SELECT *, coalesce(close_price - lag(close_price) OVER w, 0) AS d
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
means AS (
    SELECT *, avg(greatest(d, 0)) OVER f AS g, avg(greatest(-d, 0)) OVER f AS dn
    FROM moves WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
flags AS (
    SELECT m.symbol, m.timeframe, m.ts, m.close_price AS close, a.ema10, a.ema50, a.ema200,
           CASE WHEN m.idx < 13 OR (m.g = 0 AND m.dn = 0) THEN NULL
                WHEN m.dn = 0 THEN 100.0
                ELSE 100 - 100 / (1 + m.g / m.dn) END AS rsi
    FROM means m JOIN averages a USING (symbol, timeframe, idx))
SELECT symbol, timeframe, ts, close, ema10, ema50, ema200, rsi,
       close > ema10 AND ema10 > ema50 AND ema50 > ema200 AND rsi > 50 AS aligned
FROM flags
WHERE rsi IS NOT NULL
"""

POLICY_FEATURES_SQL = CANDLE_AVERAGES_CTE + """
, moves AS (
    SELECT *, coalesce(close_price - lag(close_price) OVER w, 0) AS d
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
means AS (
    SELECT *, avg(greatest(d, 0)) OVER f AS g, avg(greatest(-d, 0)) OVER f AS dn
    FROM moves WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT m.symbol, m.timeframe, m.ts, m.open_price AS open, m.high_price AS high, m.low_price AS low,
       m.close_price AS close, m.volume, a.ema10, a.ema50, a.ema200, a.ema12 - a.ema26 AS macd,
       a.ema12 - a.ema26 - a.macd_signal AS macd_hist,
       CASE WHEN m.idx < 13 OR (m.g = 0 AND m.dn = 0) THEN NULL
            WHEN m.dn = 0 THEN 100.0
            ELSE 100 - 100 / (1 + m.g / m.dn) END AS rsi
FROM means m JOIN averages a USING (symbol, timeframe, idx)
"""

BARRIER_LABELS_CTE = CANDLE_SERIES_CTE + """
, returns AS (
    SELECT *, CASE WHEN lag(close_price) OVER w <> 0 THEN close_price / lag(close_price) OVER w - 1 END AS ret
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
vols AS (
    SELECT *, CASE WHEN count(ret) OVER f = 100 THEN stddev_samp(ret) OVER f ELSE 0 END AS vol
    FROM returns WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)),
anchors AS (
    SELECT *, close_price * (1 + CASE WHEN vol = 0 THEN 0.0001 ELSE vol END * CAST(2 AS DOUBLE)) AS upper,
              close_price * (1 - CASE WHEN vol = 0 THEN 0.0001 ELSE vol END * CAST(2 AS DOUBLE)) AS lower
    FROM vols WHERE idx >= 59 AND idx <= n - 32),
hits AS (
    SELECT a.symbol, a.timeframe, a.idx,
           min(CASE WHEN f.close_price >= a.upper THEN f.idx END) AS up_at,
           min(CASE WHEN f.close_price <= a.lower THEN f.idx END) AS down_at
    FROM anchors a JOIN series f
      ON f.symbol = a.symbol AND f.timeframe = a.timeframe AND f.idx BETWEEN a.idx + 1 AND a.idx + 30
    GROUP BY a.symbol, a.timeframe, a.idx)
"""

TRIPLE_BARRIER_LABELS_SQL = BARRIER_LABELS_CTE + """
SELECT a.symbol, a.timeframe, a.idx - 59 AS sample_idx, a.ts, a.upper, a.lower,
       CAST(CASE WHEN h.up_at IS NOT NULL AND (h.down_at IS NULL OR h.up_at < h.down_at) THEN 1
                 WHEN h.down_at IS NOT NULL THEN 2 ELSE 0 END AS INTEGER) AS label
FROM anchors a JOIN hits h USING (symbol, timeframe, idx)
"""

CLASS_WEIGHTS_SQL = BARRIER_LABELS_CTE + """
, labelled AS (
    SELECT a.symbol, a.timeframe, a.idx - 59 AS sample_idx, a.n,
           CASE WHEN h.up_at IS NOT NULL AND (h.down_at IS NULL OR h.up_at < h.down_at) THEN 1
                WHEN h.down_at IS NOT NULL THEN 2 ELSE 0 END AS label
    FROM anchors a JOIN hits h USING (symbol, timeframe, idx)),
train AS (
    SELECT * FROM labelled WHERE sample_idx < floor(0.8 * greatest(n - 90, 0))),
counts AS (
    SELECT symbol, timeframe, label, count(*) AS count FROM train GROUP BY symbol, timeframe, label)
SELECT symbol, timeframe, CAST(label AS INTEGER) AS label, count,
       sum(count) OVER s / (count(*) OVER s * count) AS weight
FROM counts
WINDOW s AS (PARTITION BY symbol, timeframe)
"""

SELECT_BARS_SQL = """
SELECT candle_id, symbol, timeframe, ts, open_price, high_price, low_price, close_price, volume
FROM candles
WHERE symbol IN ('ORX-USD', 'VLT-USD', 'BPRZ-USD') AND timeframe = '1h'
  AND ts >= TIMESTAMP '2023-11-28 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
"""

LABEL_DISTRIBUTION_SQL = BARRIER_LABELS_CTE + """
, labelled AS (
    SELECT a.symbol, a.timeframe,
           CASE WHEN h.up_at IS NOT NULL AND (h.down_at IS NULL OR h.up_at < h.down_at) THEN 1
                WHEN h.down_at IS NOT NULL THEN 2 ELSE 0 END AS label
    FROM anchors a JOIN hits h USING (symbol, timeframe, idx)),
counts AS (
    SELECT s.symbol, s.timeframe, count(l.label) AS samples, count_if(l.label = 0) AS timeout,
           count_if(l.label = 1) AS profit, count_if(l.label = 2) AS stop_loss
    FROM (SELECT DISTINCT symbol, timeframe FROM series) s LEFT JOIN labelled l USING (symbol, timeframe)
    GROUP BY s.symbol, s.timeframe)
SELECT symbol, timeframe, samples, timeout, profit, stop_loss,
       CASE WHEN samples > 0 THEN 100.0 * timeout / samples END AS timeout_pct,
       CASE WHEN samples > 0 THEN 100.0 * profit / samples END AS profit_pct,
       CASE WHEN samples > 0 THEN 100.0 * stop_loss / samples END AS stop_loss_pct,
       coalesce(samples > 0 AND 100.0 * timeout / samples > 60, false) AS imbalanced
FROM counts
"""


"""Indicator reports over the stored candle table.

Each job reads ``candles``, builds the candle series (one row per
``(symbol, timeframe, ts)``, smallest ``candle_id`` kept, ordered by ``ts``)
and returns the indicator columns keyed by ``symbol, timeframe, ts``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators.bars import candle_series
from candlewick.operators.stops import parabolic_sar as sar_levels
from candlewick.sources.tables import read_table

CANDLE_COLUMNS = ["candle_id", "symbol", "timeframe", "ts", "open_price", "high_price", "low_price",
                  "close_price", "volume"]


def load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_series(read_table(spark, tables_dir, "candles", CANDLE_COLUMNS))


def _report(spark: SparkSession, tables_dir: str, fn: Callable[[DataFrame], DataFrame], cols: list[str],
            casts: dict[str, str] | None = None) -> DataFrame:
    out = fn(load_series(spark, tables_dir))
    casts = casts or {}
    return out.select("symbol", "timeframe", "ts", *[F.col(c).cast(casts.get(c, "double")).alias(c) for c in cols])


def bollinger_bands(spark, tables_dir):
    """Twenty-bar Bollinger bands at two population standard deviations."""
    return _report(spark, tables_dir, ind.bollinger,
                   ["mavg", "hband", "lband", "width", "pband", "hind", "lind"], {"hind": "int", "lind": "int"})


def keltner_channel(spark, tables_dir):
    """Ten-bar Keltner channel of the typical price and bar range."""
    return _report(spark, tables_dir, ind.keltner,
                   ["mband", "hband", "lband", "width", "pband", "hind", "lind"], {"hind": "int", "lind": "int"})


def donchian_channel(spark, tables_dir):
    """Twenty-bar lowest low, highest high, midpoint, width and close position."""
    return _report(spark, tables_dir, ind.donchian, ["lband", "hband", "mband", "width", "pband"])


def average_true_range(spark, tables_dir):
    """Ten-bar Wilder average true range seeded by its first ten-bar mean."""
    return _report(spark, tables_dir, ind.average_true_range, ["atr"])


def ulcer_index(spark, tables_dir):
    """Fourteen-bar RMS percent drawdown from the rolling maximum close."""
    return _report(spark, tables_dir, ind.ulcer_index, ["ui"])


def macd(spark, tables_dir):
    """MACD line (EMA12 - EMA26), its EMA9 signal and their difference."""
    return _report(spark, tables_dir, ind.macd, ["macd", "signal", "diff"])


def sma_pair(spark, tables_dir):
    """Fast 12-bar and slow 26-bar simple averages of the close."""
    return _report(spark, tables_dir, ind.sma_pair, ["sma_fast", "sma_slow"])


def ema_pair(spark, tables_dir):
    """Fast 12-bar and slow 26-bar exponential averages of the close."""
    return _report(spark, tables_dir, ind.ema_pair, ["ema_fast", "ema_slow"])


def vortex(spark, tables_dir):
    """Fourteen-bar vortex indicator."""
    return _report(spark, tables_dir, ind.vortex, ["vip", "vin", "diff"])


def trix(spark, tables_dir):
    """Percent change of a triple 15-bar EMA of the close."""
    return _report(spark, tables_dir, ind.trix, ["trix"])


def stochastic_rsi(spark, tables_dir):
    """Position of the Wilder RSI in its 14-bar range, with 3-bar K and D."""
    return _report(spark, tables_dir, ind.stochastic_rsi, ["srsi", "k", "d"])


def true_strength(spark, tables_dir):
    """Double-smoothed (25, 13) close change over double-smoothed absolute change."""
    return _report(spark, tables_dir, ind.true_strength, ["tsi"])


def ultimate_oscillator(spark, tables_dir):
    """4:2:1 mix of buying pressure over true range across 7, 14 and 28 bars."""
    return _report(spark, tables_dir, ind.ultimate_oscillator, ["uo"])


def stochastic(spark, tables_dir):
    """Fourteen-bar stochastic oscillator with its 3-bar signal."""
    return _report(spark, tables_dir, ind.stochastic, ["k", "d"])


def williams_r(spark, tables_dir):
    """Fourteen-bar Williams %R."""
    return _report(spark, tables_dir, ind.williams_r, ["wr"])


def awesome_oscillator(spark, tables_dir):
    """Five-bar minus 34-bar mean of the bar midpoint."""
    return _report(spark, tables_dir, ind.awesome_oscillator, ["ao"])


def rate_of_change(spark, tables_dir):
    """Twelve-bar rate of change of the close in percent."""
    return _report(spark, tables_dir, ind.rate_of_change, ["roc"])


def parabolic_sar(spark, tables_dir):
    """Parabolic stop-and-reverse (step 0.02, maximum 0.2): stop, up and down levels, reversal flags."""
    return _report(spark, tables_dir, sar_levels,
                   ["psar", "psar_up", "psar_down", "psar_up_ind", "psar_down_ind"],
                   {"psar_up_ind": "int", "psar_down_ind": "int"})


def price_oscillator(spark, tables_dir):
    """Percentage price oscillator (12, 26) with 9-bar signal and histogram."""
    return _report(spark, tables_dir, ind.price_oscillator, ["ppo", "signal", "hist"])


def volume_oscillator(spark, tables_dir):
    """Percentage volume oscillator (12, 26) with 9-bar signal and histogram."""
    return _report(spark, tables_dir, ind.volume_oscillator, ["pvo", "signal", "hist"])


def kama(spark, tables_dir):
    """Kaufman adaptive moving average (10, 2, 30)."""
    return _report(spark, tables_dir, ind.kama, ["kama"])


def mass_index(spark, tables_dir):
    """Twenty-five-bar sum of single over double 9-bar EMA of the bar range."""
    return _report(spark, tables_dir, ind.mass_index, ["mass"])


def detrended_price(spark, tables_dir):
    """Close eleven bars back minus the 20-bar mean close."""
    return _report(spark, tables_dir, ind.detrended_price, ["dpo"])


def know_sure_thing(spark, tables_dir):
    """Know-sure-thing momentum, its 9-bar signal and their difference."""
    return _report(spark, tables_dir, ind.know_sure_thing, ["kst", "sig", "diff"])


def ichimoku(spark, tables_dir):
    """Ichimoku conversion, base, leading spans and spans shifted 26 bars."""
    return _report(spark, tables_dir, ind.ichimoku,
                   ["conv", "base", "span_a", "span_b", "span_a_shifted", "span_b_shifted"])


def schaff_trend_cycle(spark, tables_dir):
    """Schaff trend cycle: MACD (23, 50) through two 10-bar stochastics with EMA3 smoothing."""
    return _report(spark, tables_dir, ind.schaff_trend_cycle, ["stc"])


def adx(spark, tables_dir):
    """Fourteen-bar Wilder directional indicators and average directional index."""
    return _report(spark, tables_dir, ind.adx, ["pdi", "ndi", "adx"])


def commodity_channel(spark, tables_dir):
    """Twenty-bar commodity channel index of the typical price."""
    return _report(spark, tables_dir, ind.commodity_channel, ["cci"])


def aroon(spark, tables_dir):
    """Twenty-five-bar Aroon up, down and oscillator."""
    return _report(spark, tables_dir, ind.aroon, ["up", "down", "osc"])


def rsi_wilder(spark, tables_dir):
    """Fourteen-bar RSI with Wilder-smoothed gains and losses."""
    return _report(spark, tables_dir, ind.rsi_wilder, ["rsi"])


def rsi_simple(spark, tables_dir):
    """Fourteen-bar RSI with simple means of gains and losses."""
    return _report(spark, tables_dir, ind.rsi_simple, ["rsi"])


def return_features(spark, tables_dir):
    """Simple, log and cumulative return of the close in percent."""
    return _report(spark, tables_dir, ind.return_features, ["dr", "dlr", "cr"])


def force_index(spark, tables_dir):
    """Thirteen-bar EMA of close change times volume."""
    return _report(spark, tables_dir, ind.force_index, ["fi"])


def ease_of_movement(spark, tables_dir):
    """Ease of movement and its 14-bar mean."""
    return _report(spark, tables_dir, ind.ease_of_movement, ["emv", "sma_emv"])


def rolling_vwap(spark, tables_dir):
    """Fourteen-bar volume-weighted typical price."""
    return _report(spark, tables_dir, ind.rolling_vwap, ["vwap"])


def money_flow_index(spark, tables_dir):
    """Fourteen-bar money flow index."""
    return _report(spark, tables_dir, ind.money_flow_index, ["mfi"])


def accumulation_distribution(spark, tables_dir):
    """Running total of close-location-weighted volume."""
    return _report(spark, tables_dir, ind.accumulation_distribution, ["adl"])


def on_balance_volume(spark, tables_dir):
    """Running total of signed volume."""
    return _report(spark, tables_dir, ind.on_balance_volume, ["obv"])


def chaikin_money_flow(spark, tables_dir):
    """Twenty-bar Chaikin money flow."""
    return _report(spark, tables_dir, ind.chaikin_money_flow, ["cmf"])


def volume_price_trend(spark, tables_dir):
    """Running total of volume times the close's simple return."""
    return _report(spark, tables_dir, ind.volume_price_trend, ["vpt"])


def negative_volume_index(spark, tables_dir):
    """From 1000, compound the close's return on falling-volume bars."""
    return _report(spark, tables_dir, ind.negative_volume_index, ["nvi"])


def simple_return(spark, tables_dir):
    """Bar-to-bar simple return of the close."""
    return _report(spark, tables_dir, ind.simple_return, ["ret"])


def rolling_volatility(spark, tables_dir):
    """Rolling 100-bar volatility of returns and of bar change."""
    return _report(spark, tables_dir, ind.rolling_volatility, ["vol_return", "vol_change"])


def ema_close(spark, tables_dir):
    """EMAs of the close with spans 10, 50 and 200."""
    return _report(spark, tables_dir, ind.ema_close, ["ema10", "ema50", "ema200"])


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL (DuckDB dialect) over the ``candles`` table that states what the jobs above return, one
# whole-series window at a time.  Tests run them beside the jobs and compare.

CANDLE_SERIES_CTE = """
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY candle_id) AS copy_no
        FROM candles)
    WHERE copy_no = 1),
series AS (
    SELECT symbol, timeframe, ts, candle_id, open_price, high_price, low_price, close_price, volume,
           row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts) - 1 AS idx,
           count(*) OVER (PARTITION BY symbol, timeframe) AS n
    FROM kept)
"""

SIMPLE_RETURN_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN lag(close_price) OVER w <> 0 THEN close_price / lag(close_price) OVER w - 1 END AS ret
FROM series
WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)
"""

RSI_SIMPLE_SQL = CANDLE_SERIES_CTE + """
, moves AS (
    SELECT *, coalesce(close_price - lag(close_price) OVER w, 0) AS d
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
means AS (
    SELECT *, avg(greatest(d, 0)) OVER f AS g, avg(greatest(-d, 0)) OVER f AS dn
    FROM moves WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts,
       CASE WHEN idx < 13 OR (g = 0 AND dn = 0) THEN NULL
            WHEN dn = 0 THEN 100.0
            ELSE 100 - 100 / (1 + g / dn) END AS rsi
FROM means
"""

SMA_PAIR_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 11 THEN avg(close_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                                      ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS sma_fast,
       CASE WHEN idx >= 25 THEN avg(close_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                                      ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) END AS sma_slow
FROM series
"""

DONCHIAN_CHANNEL_SQL = CANDLE_SERIES_CTE + """
, bands AS (
    SELECT *, min(low_price) OVER f AS lo, max(high_price) OVER f AS hi
    FROM series WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 19 THEN lo END AS lband,
       CASE WHEN idx >= 19 THEN hi END AS hband,
       CASE WHEN idx >= 19 THEN (hi + lo) / 2 END AS mband,
       CASE WHEN idx >= 19 THEN 100 * (hi - lo) / ((hi + lo) / 2) END AS width,
       CASE WHEN idx >= 19 AND hi <> lo THEN (close_price - lo) / (hi - lo) END AS pband
FROM bands
"""

WILLIAMS_R_SQL = CANDLE_SERIES_CTE + """
, ranges AS (
    SELECT *, max(high_price) OVER f AS hh, min(low_price) OVER f AS ll
    FROM series WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 13 AND hh <> ll THEN -100 * (hh - close_price) / (hh - ll) END AS wr
FROM ranges
"""

STOCHASTIC_SQL = CANDLE_SERIES_CTE + """
, ranges AS (
    SELECT *, max(high_price) OVER f AS hh, min(low_price) OVER f AS ll
    FROM series WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
k AS (
    SELECT *, CASE WHEN idx >= 13 AND hh <> ll THEN 100 * (close_price - ll) / (hh - ll) END AS k FROM ranges)
SELECT symbol, timeframe, ts, k,
       CASE WHEN count(k) OVER f = 3 THEN avg(k) OVER f END AS d
FROM k WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

RATE_OF_CHANGE_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 12 AND lag(close_price, 12) OVER w <> 0
            THEN 100 * (close_price / lag(close_price, 12) OVER w - 1) END AS roc
FROM series
WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)
"""

AWESOME_OSCILLATOR_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 33 THEN
            avg((high_price + low_price) / 2) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                                   ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
          - avg((high_price + low_price) / 2) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                                   ROWS BETWEEN 33 PRECEDING AND CURRENT ROW) END AS ao
FROM series
"""

DETRENDED_PRICE_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 19 THEN
            lag(close_price, 11) OVER (PARTITION BY symbol, timeframe ORDER BY idx)
          - avg(close_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS dpo
FROM series
"""

BOLLINGER_BANDS_SQL = CANDLE_SERIES_CTE + """
, stats AS (
    SELECT *, avg(close_price) OVER f AS m, stddev_pop(close_price) OVER f AS sd
    FROM series WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
bands AS (
    SELECT *, m + 2 * sd AS hb, m - 2 * sd AS lb FROM stats WHERE idx >= 19)
SELECT s.symbol, s.timeframe, s.ts,
       b.m AS mavg, b.hb AS hband, b.lb AS lband, 100 * (b.hb - b.lb) / b.m AS width,
       CASE WHEN b.hb <> b.lb THEN (b.close_price - b.lb) / (b.hb - b.lb) END AS pband,
       CASE WHEN b.idx IS NULL THEN NULL WHEN b.close_price > b.hb THEN 1 ELSE 0 END AS hind,
       CASE WHEN b.idx IS NULL THEN NULL WHEN b.close_price < b.lb THEN 1 ELSE 0 END AS lind
FROM series s LEFT JOIN bands b USING (symbol, timeframe, idx)
"""

ROLLING_VWAP_SQL = CANDLE_SERIES_CTE + """
, sums AS (
    SELECT *, sum((high_price + low_price + close_price) / 3 * volume) OVER f AS pv, sum(volume) OVER f AS v
    FROM series WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts, CASE WHEN idx >= 13 AND v <> 0 THEN pv / v END AS vwap
FROM sums
"""

CHAIKIN_MONEY_FLOW_SQL = CANDLE_SERIES_CTE + """
, flows AS (
    SELECT *, CASE WHEN high_price = low_price THEN 0
                   ELSE (2 * close_price - high_price - low_price) / (high_price - low_price) END * volume AS mfv
    FROM series),
sums AS (
    SELECT *, sum(mfv) OVER f AS smfv, sum(volume) OVER f AS sv
    FROM flows WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts, CASE WHEN idx >= 19 AND sv <> 0 THEN smfv / sv END AS cmf
FROM sums
"""

ACCUMULATION_DISTRIBUTION_SQL = CANDLE_SERIES_CTE + """
, flows AS (
    SELECT *, CASE WHEN high_price = low_price THEN 0
                   ELSE (2 * close_price - high_price - low_price) / (high_price - low_price) END * volume AS mfv
    FROM series)
SELECT symbol, timeframe, ts,
       sum(mfv) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS UNBOUNDED PRECEDING) AS adl
FROM flows
"""

ON_BALANCE_VOLUME_SQL = CANDLE_SERIES_CTE + """
, signed AS (
    SELECT *, CASE WHEN close_price < lag(close_price) OVER w THEN -volume ELSE volume END AS sv
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx))
SELECT symbol, timeframe, ts,
       sum(sv) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS UNBOUNDED PRECEDING) AS obv
FROM signed
"""

VOLUME_PRICE_TREND_SQL = CANDLE_SERIES_CTE + """
, parts AS (
    SELECT *, CASE WHEN lag(close_price) OVER w IS NULL OR lag(close_price) OVER w = 0 THEN 0
                   ELSE volume * (close_price / lag(close_price) OVER w - 1) END AS part
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx))
SELECT symbol, timeframe, ts,
       sum(part) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vpt
FROM parts
"""

MONEY_FLOW_INDEX_SQL = CANDLE_SERIES_CTE + """
, typical AS (
    SELECT *, (high_price + low_price + close_price) / 3 AS tp FROM series),
flows AS (
    SELECT *, CASE WHEN tp > lag(tp) OVER w THEN tp * volume ELSE 0 END AS up_flow,
              CASE WHEN tp < lag(tp) OVER w THEN tp * volume ELSE 0 END AS down_flow
    FROM typical WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
sums AS (
    SELECT *, sum(up_flow) OVER f AS up, sum(down_flow) OVER f AS down
    FROM flows WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 14 AND NOT (up = 0 AND down = 0) THEN 100 * up / (up + down) END AS mfi
FROM sums
"""

COMMODITY_CHANNEL_SQL = CANDLE_SERIES_CTE + """
, typical AS (
    SELECT *, (high_price + low_price + close_price) / 3 AS tp FROM series),
means AS (
    SELECT *, avg(tp) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m
    FROM typical),
deviation AS (
    SELECT a.symbol, a.timeframe, a.idx, avg(abs(b.tp - a.m)) AS mad
    FROM means a JOIN typical b
      ON a.symbol = b.symbol AND a.timeframe = b.timeframe AND b.idx BETWEEN a.idx - 19 AND a.idx
    WHERE a.idx >= 19
    GROUP BY a.symbol, a.timeframe, a.idx)
SELECT m.symbol, m.timeframe, m.ts,
       CASE WHEN d.mad <> 0 THEN (m.tp - m.m) / (0.015 * d.mad) END AS cci
FROM means m LEFT JOIN deviation d USING (symbol, timeframe, idx)
"""

ROLLING_VOLATILITY_SQL = CANDLE_SERIES_CTE + """
, parts AS (
    SELECT *, CASE WHEN lag(close_price) OVER w <> 0 THEN close_price / lag(close_price) OVER w - 1 END AS ret,
              close_price - open_price AS change
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx))
SELECT symbol, timeframe, ts,
       CASE WHEN count(ret) OVER f = 100 THEN stddev_samp(ret) OVER f ELSE 0 END AS vol_return,
       CASE WHEN count(change) OVER f = 100 THEN stddev_samp(change) OVER f ELSE 0 END AS vol_change
FROM parts
WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
"""

VORTEX_SQL = CANDLE_SERIES_CTE + """
, moves AS (
    SELECT *, abs(high_price - lag(low_price) OVER w) AS vmp, abs(low_price - lag(high_price) OVER w) AS vmm,
              greatest(high_price, lag(close_price) OVER w) - least(low_price, lag(close_price) OVER w) AS tr
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
sums AS (
    SELECT *, sum(vmp) OVER f AS sp, sum(vmm) OVER f AS sm, sum(tr) OVER f AS st
    FROM moves WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 14 AND st <> 0 THEN sp / st END AS vip,
       CASE WHEN idx >= 14 AND st <> 0 THEN sm / st END AS vin,
       CASE WHEN idx >= 14 AND st <> 0 THEN sp / st - sm / st END AS diff
FROM sums
"""

ULTIMATE_OSCILLATOR_SQL = CANDLE_SERIES_CTE + """
, moves AS (
    SELECT *, close_price - least(low_price, lag(close_price) OVER w) AS bp,
              greatest(high_price, lag(close_price) OVER w) - least(low_price, lag(close_price) OVER w) AS tr
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
sums AS (
    SELECT *,
           sum(bp) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS b7,
           sum(tr) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS t7,
           sum(bp) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS b14,
           sum(tr) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS t14,
           sum(bp) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS b28,
           sum(tr) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS t28
    FROM moves)
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 28 AND t7 <> 0 AND t14 <> 0 AND t28 <> 0
            THEN 100 * (4 * (b7 / t7) + 2 * (b14 / t14) + b28 / t28) / 7 END AS uo
FROM sums
"""

EASE_OF_MOVEMENT_SQL = CANDLE_SERIES_CTE + """
, moves AS (
    SELECT *, CASE WHEN volume <> 0 THEN 1e8 * ((high_price - lag(high_price) OVER w) + (low_price - lag(low_price) OVER w))
                                        * (high_price - low_price) / (2 * volume) END AS emv
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx))
SELECT symbol, timeframe, ts, emv,
       CASE WHEN count(emv) OVER f = 14 THEN avg(emv) OVER f END AS sma_emv
FROM moves WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

KELTNER_CHANNEL_SQL = CANDLE_SERIES_CTE + """
, typical AS (
    SELECT *, (high_price + low_price + close_price) / 3 AS tp FROM series),
bands AS (
    SELECT *, avg(tp) OVER f AS mb, avg(tp + (high_price - low_price)) OVER f AS hb,
              avg(tp - (high_price - low_price)) OVER f AS lb
    FROM typical WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 9 THEN mb END AS mband,
       CASE WHEN idx >= 9 THEN hb END AS hband,
       CASE WHEN idx >= 9 THEN lb END AS lband,
       CASE WHEN idx >= 9 THEN 100 * (hb - lb) / mb END AS width,
       CASE WHEN idx >= 9 AND hb <> lb THEN (close_price - lb) / (hb - lb) END AS pband,
       CASE WHEN idx >= 9 THEN CASE WHEN close_price > hb THEN 1 ELSE 0 END END AS hind,
       CASE WHEN idx >= 9 THEN CASE WHEN close_price < lb THEN 1 ELSE 0 END END AS lind
FROM bands
"""

ULCER_INDEX_SQL = CANDLE_SERIES_CTE + """
, peaks AS (
    SELECT *, CASE WHEN idx >= 13 THEN max(close_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                          ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS m
    FROM series),
drawdowns AS (
    SELECT *, 100 * (close_price - m) / m AS dd FROM peaks)
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 26 THEN sqrt(avg(dd * dd) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                                       ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) END AS ui
FROM drawdowns
"""

AROON_SQL = CANDLE_SERIES_CTE + """
, frames AS (
    SELECT a.symbol, a.timeframe, a.idx, b.idx AS j, b.high_price, b.low_price,
           max(b.high_price) OVER (PARTITION BY a.symbol, a.timeframe, a.idx) AS hh,
           min(b.low_price) OVER (PARTITION BY a.symbol, a.timeframe, a.idx) AS ll
    FROM series a JOIN series b
      ON a.symbol = b.symbol AND a.timeframe = b.timeframe AND b.idx BETWEEN a.idx - 25 AND a.idx
    WHERE a.idx >= 25),
extremes AS (
    SELECT symbol, timeframe, idx,
           min(CASE WHEN high_price = hh THEN j END) - (idx - 25) AS k_up,
           min(CASE WHEN low_price = ll THEN j END) - (idx - 25) AS k_down
    FROM frames GROUP BY symbol, timeframe, idx)
SELECT s.symbol, s.timeframe, s.ts,
       100.0 * e.k_up / 25 AS up, 100.0 * e.k_down / 25 AS down, 100.0 * e.k_up / 25 - 100.0 * e.k_down / 25 AS osc
FROM series s LEFT JOIN extremes e USING (symbol, timeframe, idx)
"""

ICHIMOKU_SQL = CANDLE_SERIES_CTE + """
, mids AS (
    SELECT *,
           CASE WHEN idx >= 8 THEN (max(high_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                      ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)
                                  + min(low_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                      ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) / 2 END AS conv,
           CASE WHEN idx >= 25 THEN (max(high_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                      ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)
                                  + min(low_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                      ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)) / 2 END AS base,
           CASE WHEN idx >= 51 THEN (max(high_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                      ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
                                  + min(low_price) OVER (PARTITION BY symbol, timeframe ORDER BY idx
                                      ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)) / 2 END AS span_b
    FROM series),
spans AS (
    SELECT *, (conv + base) / 2 AS span_a FROM mids)
SELECT symbol, timeframe, ts, conv, base, span_a, span_b,
       lag(span_a, 26) OVER w AS span_a_shifted, lag(span_b, 26) OVER w AS span_b_shifted
FROM spans WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)
"""

KNOW_SURE_THING_SQL = CANDLE_SERIES_CTE + """
, rocs AS (
    SELECT *, 100 * (close_price / lag(close_price, 10) OVER w - 1) AS roc10,
              100 * (close_price / lag(close_price, 15) OVER w - 1) AS roc15,
              100 * (close_price / lag(close_price, 20) OVER w - 1) AS roc20,
              100 * (close_price / lag(close_price, 30) OVER w - 1) AS roc30
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
smoothed AS (
    SELECT *,
           CASE WHEN count(roc10) OVER f10 = 10 THEN avg(roc10) OVER f10 END AS r1,
           CASE WHEN count(roc15) OVER f10 = 10 THEN avg(roc15) OVER f10 END AS r2,
           CASE WHEN count(roc20) OVER f10 = 10 THEN avg(roc20) OVER f10 END AS r3,
           CASE WHEN count(roc30) OVER f15 = 15 THEN avg(roc30) OVER f15 END AS r4
    FROM rocs
    WINDOW f10 AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           f15 AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)),
total AS (
    SELECT *, r1 + 2 * r2 + 3 * r3 + 4 * r4 AS kst FROM smoothed),
signal AS (
    SELECT *, CASE WHEN count(kst) OVER f9 = 9 THEN avg(kst) OVER f9 END AS sig
    FROM total WINDOW f9 AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 8 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts, kst, sig, kst - sig AS diff
FROM signal
"""

RETURN_FEATURES_SQL = CANDLE_SERIES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN lag(close_price) OVER w <> 0 THEN 100 * (close_price / lag(close_price) OVER w - 1) END AS dr,
       CASE WHEN lag(close_price) OVER w <> 0 THEN 100 * ln(close_price / lag(close_price) OVER w) END AS dlr,
       CASE WHEN first_value(close_price) OVER w <> 0
            THEN 100 * (close_price / first_value(close_price) OVER w - 1) END AS cr
FROM series
WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)
"""

# Exponential averages stated as the recurrence itself: one recursive step per bar, all series at once.
CANDLE_AVERAGES_CTE = CANDLE_SERIES_CTE.replace("WITH kept", "WITH RECURSIVE kept", 1) + """
, averages(symbol, timeframe, idx, close_price, volume, ema10, ema50, ema200, ema12, ema26, macd_signal,
           ppo_signal, fi, nvi) AS (
    SELECT symbol, timeframe, idx, close_price, volume, close_price, close_price, close_price, close_price,
           close_price, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(NULL AS DOUBLE), CAST(1000 AS DOUBLE)
    FROM series WHERE idx = 0
    UNION ALL
    SELECT s.symbol, s.timeframe, s.idx, s.close_price, s.volume,
           (2.0 / 11) * s.close_price + (1 - 2.0 / 11) * a.ema10,
           (2.0 / 51) * s.close_price + (1 - 2.0 / 51) * a.ema50,
           (2.0 / 201) * s.close_price + (1 - 2.0 / 201) * a.ema200,
           (2.0 / 13) * s.close_price + (1 - 2.0 / 13) * a.ema12,
           (2.0 / 27) * s.close_price + (1 - 2.0 / 27) * a.ema26,
           (2.0 / 10) * (((2.0 / 13) * s.close_price + (1 - 2.0 / 13) * a.ema12)
                         - ((2.0 / 27) * s.close_price + (1 - 2.0 / 27) * a.ema26))
             + (1 - 2.0 / 10) * a.macd_signal,
           (2.0 / 10) * (100 * (((2.0 / 13) * s.close_price + (1 - 2.0 / 13) * a.ema12)
                                - ((2.0 / 27) * s.close_price + (1 - 2.0 / 27) * a.ema26))
                         / ((2.0 / 27) * s.close_price + (1 - 2.0 / 27) * a.ema26))
             + (1 - 2.0 / 10) * a.ppo_signal,
           CASE WHEN a.idx = 0 THEN (s.close_price - a.close_price) * s.volume
                ELSE (2.0 / 14) * ((s.close_price - a.close_price) * s.volume) + (1 - 2.0 / 14) * a.fi END,
           CASE WHEN s.volume < a.volume THEN a.nvi * s.close_price / a.close_price ELSE a.nvi END
    FROM averages a JOIN series s
      ON s.symbol = a.symbol AND s.timeframe = a.timeframe AND s.idx = a.idx + 1)
"""

EMA_CLOSE_SQL = CANDLE_AVERAGES_CTE + """
SELECT s.symbol, s.timeframe, s.ts, a.ema10, a.ema50, a.ema200
FROM series s JOIN averages a USING (symbol, timeframe, idx)
"""

EMA_PAIR_SQL = CANDLE_AVERAGES_CTE + """
SELECT s.symbol, s.timeframe, s.ts, a.ema12 AS ema_fast, a.ema26 AS ema_slow
FROM series s JOIN averages a USING (symbol, timeframe, idx)
"""

MACD_SQL = CANDLE_AVERAGES_CTE + """
SELECT s.symbol, s.timeframe, s.ts, a.ema12 - a.ema26 AS macd, a.macd_signal AS signal,
       a.ema12 - a.ema26 - a.macd_signal AS diff
FROM series s JOIN averages a USING (symbol, timeframe, idx)
"""

PRICE_OSCILLATOR_SQL = CANDLE_AVERAGES_CTE + """
SELECT s.symbol, s.timeframe, s.ts, 100 * (a.ema12 - a.ema26) / a.ema26 AS ppo, a.ppo_signal AS signal,
       100 * (a.ema12 - a.ema26) / a.ema26 - a.ppo_signal AS hist
FROM series s JOIN averages a USING (symbol, timeframe, idx)
"""

FORCE_INDEX_SQL = CANDLE_AVERAGES_CTE + """
SELECT s.symbol, s.timeframe, s.ts, a.fi
FROM series s JOIN averages a USING (symbol, timeframe, idx)
"""

NEGATIVE_VOLUME_INDEX_SQL = CANDLE_AVERAGES_CTE + """
SELECT s.symbol, s.timeframe, s.ts, a.nvi
FROM series s JOIN averages a USING (symbol, timeframe, idx)
"""

# Wilder and chained exponential averages, also stated as the recurrence, one recursive step per bar.
SMOOTHED_AVERAGES_CTE = CANDLE_SERIES_CTE.replace("WITH kept", "WITH RECURSIVE kept", 1) + """
, bars AS (
    SELECT *, close_price - lag(close_price) OVER w AS m,
           CASE WHEN idx = 0 THEN high_price - low_price
                ELSE greatest(high_price, lag(close_price) OVER w) - least(low_price, lag(close_price) OVER w) END
             AS tr
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
seeded AS (
    SELECT *, avg(tr) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
             AS tr_seed
    FROM bars),
smooth(symbol, timeframe, idx, gain, loss, atr, e1, e2, e3, m25, m13, a25, a13, v12, v26, pvo_signal, r1, r2) AS (
    SELECT symbol, timeframe, idx, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
           CASE WHEN idx = 9 THEN tr_seed END,
           close_price, close_price, close_price,
           CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
           volume, volume, CASE WHEN volume <> 0 THEN CAST(0 AS DOUBLE) END,
           high_price - low_price, high_price - low_price
    FROM seeded WHERE idx = 0
    UNION ALL
    SELECT s.symbol, s.timeframe, s.idx,
           CASE WHEN s.idx = 1 THEN greatest(s.m, 0) ELSE (1.0 / 14) * greatest(s.m, 0) + (1 - 1.0 / 14) * p.gain END,
           CASE WHEN s.idx = 1 THEN greatest(-s.m, 0) ELSE (1.0 / 14) * greatest(-s.m, 0) + (1 - 1.0 / 14) * p.loss END,
           CASE WHEN s.idx = 9 THEN s.tr_seed WHEN s.idx > 9 THEN (p.atr * 9 + s.tr) / 10 END,
           (2.0 / 16) * s.close_price + (1 - 2.0 / 16) * p.e1,
           (2.0 / 16) * ((2.0 / 16) * s.close_price + (1 - 2.0 / 16) * p.e1) + (1 - 2.0 / 16) * p.e2,
           (2.0 / 16) * ((2.0 / 16) * ((2.0 / 16) * s.close_price + (1 - 2.0 / 16) * p.e1) + (1 - 2.0 / 16) * p.e2)
             + (1 - 2.0 / 16) * p.e3,
           CASE WHEN s.idx = 1 THEN s.m ELSE (2.0 / 26) * s.m + (1 - 2.0 / 26) * p.m25 END,
           CASE WHEN s.idx = 1 THEN s.m
                ELSE (2.0 / 14) * ((2.0 / 26) * s.m + (1 - 2.0 / 26) * p.m25) + (1 - 2.0 / 14) * p.m13 END,
           CASE WHEN s.idx = 1 THEN abs(s.m) ELSE (2.0 / 26) * abs(s.m) + (1 - 2.0 / 26) * p.a25 END,
           CASE WHEN s.idx = 1 THEN abs(s.m)
                ELSE (2.0 / 14) * ((2.0 / 26) * abs(s.m) + (1 - 2.0 / 26) * p.a25) + (1 - 2.0 / 14) * p.a13 END,
           (2.0 / 13) * s.volume + (1 - 2.0 / 13) * p.v12,
           (2.0 / 27) * s.volume + (1 - 2.0 / 27) * p.v26,
           (2.0 / 10) * (100 * (((2.0 / 13) * s.volume + (1 - 2.0 / 13) * p.v12)
                                - ((2.0 / 27) * s.volume + (1 - 2.0 / 27) * p.v26))
                         / ((2.0 / 27) * s.volume + (1 - 2.0 / 27) * p.v26))
             + (1 - 2.0 / 10) * p.pvo_signal,
           (2.0 / 10) * (s.high_price - s.low_price) + (1 - 2.0 / 10) * p.r1,
           (2.0 / 10) * ((2.0 / 10) * (s.high_price - s.low_price) + (1 - 2.0 / 10) * p.r1) + (1 - 2.0 / 10) * p.r2
    FROM smooth p JOIN seeded s
      ON s.symbol = p.symbol AND s.timeframe = p.timeframe AND s.idx = p.idx + 1),
smoothed AS (
    SELECT s.*, b.ts FROM smooth s JOIN series b USING (symbol, timeframe, idx))
"""

RSI_WILDER_SQL = SMOOTHED_AVERAGES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 14 AND gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi
FROM smoothed
"""

AVERAGE_TRUE_RANGE_SQL = SMOOTHED_AVERAGES_CTE + """
SELECT symbol, timeframe, ts, atr FROM smoothed
"""

TRIX_SQL = SMOOTHED_AVERAGES_CTE + """
SELECT symbol, timeframe, ts,
       100 * (e3 / lag(e3) OVER (PARTITION BY symbol, timeframe ORDER BY idx) - 1) AS trix
FROM smoothed
"""

TRUE_STRENGTH_SQL = SMOOTHED_AVERAGES_CTE + """
SELECT symbol, timeframe, ts, CASE WHEN idx >= 1 AND a13 <> 0 THEN 100 * m13 / a13 END AS tsi
FROM smoothed
"""

VOLUME_OSCILLATOR_SQL = SMOOTHED_AVERAGES_CTE + """
SELECT symbol, timeframe, ts, CASE WHEN v26 <> 0 THEN 100 * (v12 - v26) / v26 END AS pvo,
       pvo_signal AS signal, CASE WHEN v26 <> 0 THEN 100 * (v12 - v26) / v26 END - pvo_signal AS hist
FROM smoothed
"""

MASS_INDEX_SQL = SMOOTHED_AVERAGES_CTE + """
SELECT symbol, timeframe, ts,
       CASE WHEN idx >= 24 AND count_if(r2 = 0) OVER f = 0 THEN sum(r1 / CASE WHEN r2 <> 0 THEN r2 END) OVER f END
         AS mass
FROM smoothed
WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
"""

STOCHASTIC_RSI_SQL = SMOOTHED_AVERAGES_CTE + """
, rsi AS (
    SELECT *, CASE WHEN idx >= 14 AND gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi FROM smoothed),
ranged AS (
    SELECT *, CASE WHEN count(rsi) OVER f = 14 AND max(rsi) OVER f <> min(rsi) OVER f
                   THEN (rsi - min(rsi) OVER f) / (max(rsi) OVER f - min(rsi) OVER f) END AS srsi
    FROM rsi WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
k AS (
    SELECT *, CASE WHEN count(srsi) OVER f = 3 THEN avg(srsi) OVER f END AS k
    FROM ranged WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT symbol, timeframe, ts, srsi, k, CASE WHEN count(k) OVER f = 3 THEN avg(k) OVER f END AS d
FROM k WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

ADX_SQL = CANDLE_SERIES_CTE.replace("WITH kept", "WITH RECURSIVE kept", 1) + """
, moves AS (
    SELECT *, high_price - lag(high_price) OVER w AS up, lag(low_price) OVER w - low_price AS dn,
           greatest(high_price, lag(close_price) OVER w) - least(low_price, lag(close_price) OVER w) AS tr
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
directed AS (
    SELECT *, CASE WHEN up > dn AND up > 0 THEN up ELSE 0 END AS pdm,
              CASE WHEN dn > up AND dn > 0 THEN dn ELSE 0 END AS ndm
    FROM moves WHERE idx >= 1),
seeds AS (
    SELECT *, sum(pdm) OVER f AS pdm_seed, sum(ndm) OVER f AS ndm_seed, sum(tr) OVER f AS tr_seed
    FROM directed WINDOW f AS (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
wilder(symbol, timeframe, idx, sp, sn, st) AS (
    SELECT symbol, timeframe, idx, pdm_seed, ndm_seed, tr_seed FROM seeds WHERE idx = 14
    UNION ALL
    SELECT s.symbol, s.timeframe, s.idx, w.sp - w.sp / 14 + s.pdm, w.sn - w.sn / 14 + s.ndm, w.st - w.st / 14 + s.tr
    FROM wilder w JOIN seeds s ON s.symbol = w.symbol AND s.timeframe = w.timeframe AND s.idx = w.idx + 1),
indicators AS (
    SELECT *, 100 * sp / st AS pdi, 100 * sn / st AS ndi FROM wilder),
dx AS (
    SELECT *, CASE WHEN pdi + ndi = 0 THEN 0 ELSE 100 * abs(pdi - ndi) / (pdi + ndi) END AS dx,
           avg(CASE WHEN pdi + ndi = 0 THEN 0 ELSE 100 * abs(pdi - ndi) / (pdi + ndi) END)
             OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS dx_seed
    FROM indicators),
average(symbol, timeframe, idx, adx) AS (
    SELECT symbol, timeframe, idx, dx_seed FROM dx WHERE idx = 27
    UNION ALL
    SELECT d.symbol, d.timeframe, d.idx, (a.adx * 13 + d.dx) / 14
    FROM average a JOIN dx d ON d.symbol = a.symbol AND d.timeframe = a.timeframe AND d.idx = a.idx + 1)
SELECT s.symbol, s.timeframe, s.ts, i.pdi, i.ndi, a.adx
FROM series s LEFT JOIN indicators i USING (symbol, timeframe, idx) LEFT JOIN average a USING (symbol, timeframe, idx)
"""


KAMA_SQL = CANDLE_SERIES_CTE.replace("WITH kept", "WITH RECURSIVE kept", 1) + """
, moves AS (
    SELECT *, abs(close_price - lag(close_price, 10) OVER w) AS direction,
           abs(close_price - lag(close_price) OVER w) AS step
    FROM series WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY idx)),
ratios AS (
    SELECT *, sum(step) OVER (PARTITION BY symbol, timeframe ORDER BY idx ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
             AS noise
    FROM moves),
factors AS (
    SELECT *, pow(CASE WHEN noise = 0 THEN 0 ELSE direction / noise END * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS sc
    FROM ratios),
adaptive(symbol, timeframe, idx, kama) AS (
    SELECT symbol, timeframe, idx, close_price FROM factors WHERE idx = 9
    UNION ALL
    SELECT f.symbol, f.timeframe, f.idx, a.kama + f.sc * (f.close_price - a.kama)
    FROM adaptive a JOIN factors f ON f.symbol = a.symbol AND f.timeframe = a.timeframe AND f.idx = a.idx + 1)
SELECT s.symbol, s.timeframe, s.ts, a.kama
FROM series s LEFT JOIN adaptive a USING (symbol, timeframe, idx)
"""

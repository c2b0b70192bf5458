"""Tick-series jobs: gap filling and the ten-tick signal.

The ten-tick signal cuts each symbol's ticks into consecutive blocks of ten
and says BUY when the block's last price is strictly above the block's mean,
else SELL.  The comparison is exact: prices are summed as decimals, so a block
of equal prices never turns into BUY or SELL through float rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 10
CONFIDENCE = 0.99
_EXACT = "decimal(38,12)"


def block_action(last_price: Column, price_sum_exact: Column, n: int = BLOCK) -> Column:
    """BUY if ``n * last > sum`` exactly, else SELL."""
    return F.when(last_price.cast(_EXACT) * n > price_sum_exact, "BUY").otherwise("SELL")


def ten_tick_signals(series: DataFrame, keys: Sequence[str] = ("symbol",), n: int = BLOCK) -> DataFrame:
    """One row per complete block of ``n`` ticks (``window_no`` from 0), by ``idx`` order."""
    d = series.withColumn("window_no", F.expr(f"idx div {n}"))
    g = d.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("ts", "idx").alias("first_ts"),
        F.max_by("ts", "idx").alias("last_ts"),
        F.max_by("price", "idx").alias("last_price"),
        F.sum(F.col("price").cast(_EXACT)).alias("_sum"),
    )
    g = g.filter(F.col("_n") == n)
    return g.select(
        *keys,
        "window_no",
        "first_ts",
        "last_ts",
        "last_price",
        (F.col("_sum") / n).cast("double").alias("mean_price"),
        block_action(F.col("last_price"), F.col("_sum"), n).alias("action"),
    )


def candles_from_ticks(ticks: DataFrame) -> DataFrame:
    """Hourly and daily candles per symbol from the raw trade feed.

    Copies of a trade count once, trades without a price above 0 don't count, and a missing size
    counts as 0.  Days are put together from their hours, so the feed is grouped only once.
    """
    trades = ticks.filter("price > 0").select("tick_id", "symbol", "ts", "price", "size").distinct()
    order = F.struct("ts", "tick_id")
    hours = trades.groupBy("symbol", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.sum(F.coalesce("size", F.lit(0.0))).alias("size"), F.count("*").alias("n"))
    periods = F.array(F.struct(F.lit("1h").alias("timeframe"), F.col("hour").alias("ts")),
                      F.struct(F.lit("1d").alias("timeframe"), F.date_trunc("day", "hour").cast("timestamp_ntz").alias("ts")))
    return hours.select("*", F.inline(periods)).groupBy("symbol", "timeframe", "ts").agg(
        F.min_by("open", "hour").alias("open_price"), F.max("high").alias("high_price"), F.min("low").alias("low_price"),
        F.max_by("close", "hour").alias("close_price"), F.sum("size").alias("volume"), F.sum("n").alias("trades"))


def signal_message(symbol: Column, action: Column, confidence: Column) -> Column:
    """JSON text ``{"symbol":..,"action":..,"confidence":..}`` with confidence rounded to 4 places."""
    return F.to_json(F.struct(symbol.alias("symbol"), action.alias("action"),
                              F.bround(confidence, 4).alias("confidence")))


def checked_trades(feed: DataFrame) -> DataFrame:
    """Each trade of a feed once, with its number of ``deliveries`` and the column that breaks a rule of the tick table.

    ``reason`` is the first of price, size and side that is missing, or ``side`` if it has
    over four characters; it is null for a trade that the table takes.
    """
    side = F.lower(F.trim("side"))
    trades = feed.groupBy("tick_id", "symbol", "ts", "price", "size", side.alias("side")).agg(F.count("*").alias("deliveries"))
    reason = (F.when(F.col("price").isNull(), "price").when(F.col("size").isNull(), "size")
              .when(F.col("side").isNull() | (F.length("side") > 4), "side"))
    return trades.withColumn("reason", reason)

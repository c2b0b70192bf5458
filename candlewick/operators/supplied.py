"""Forecasts from supplied linear models, applied to the newest bars without any fitting.

A model holds ``bias`` and one weight per cell of a window of scaled rows, row by row from
the oldest.  It gives its target's next close on the scale of that column.  Every column is
scaled by its own minimum and maximum over the whole history that the model may see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import SERIES, candle_series
from candlewick.operators.indicators import trend_alignment
from candlewick.operators.portfolio import direction_signal, threshold_signal
from candlewick.session import cut_lineage

DAILY_ROWS, MINUTE_ROWS = 14, 60
DAILY_FEATURES = ("close", "ema10", "ema50", "ema200", "rsi", "trend")
BAR_FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume")
_CLOSE = BAR_FIELDS.index("close_price")


def _span(low: Column, high: Column) -> Column:
    """What a column's distance from its minimum is divided by; 1 for a constant column."""
    return F.when(high == low, F.lit(1.0)).otherwise(high - low)


def _weighted(rows: Column, low: Column, high: Column, fields: int, place: Column, width: Column) -> Column:
    """The part of one symbol in a model's sum.

    ``rows`` lists its ``fields`` values per window row.  In each row the weights of a field
    stand together for all ``width`` symbols, of which this one is at ``place``.
    """
    def cell(step: Column, value: Column, field: Column) -> Column:
        weight = F.get("weights", ((step * fields + field) * width + place).cast("int"))
        return weight * (value - F.get(low, field)) / _span(F.get(low, field), F.get(high, field))

    total = lambda parts: F.aggregate(parts, F.lit(0.0), lambda acc, part: acc + part)
    return total(F.transform(rows, lambda row, step: total(F.transform(row, lambda value, field: cell(step, value, field)))))


def daily_history(candles: DataFrame, days: int = 250) -> DataFrame:
    """Numbered daily series of the ``days`` up to the newest daily bar of the table."""
    daily = candles.filter("timeframe = '1d'")
    newest = daily.agg(F.max("ts")).first()[0]
    since = (newest or dt.datetime(1970, 1, 1)) - dt.timedelta(days=days)
    return candle_series(daily.filter(F.col("ts") > F.lit(since).cast("timestamp_ntz")))


def short_histories(history: DataFrame, models: DataFrame, min_bars: int = 200) -> DataFrame:
    """``model_id, model, symbol, bars`` of the daily models left out for want of ``min_bars`` bars."""
    counts = history.groupBy(F.col("symbol").alias("target")).agg(F.count("*").alias("bars"))
    bars = F.coalesce("bars", F.lit(0))
    return models.filter("timeframe = '1d'").join(counts, "target", "left").filter(bars < min_bars).select(
        "model_id", "model", F.col("target").alias("symbol"), bars.alias("bars"))


def daily_forecasts(history: DataFrame, models: DataFrame, min_bars: int = 200) -> DataFrame:
    """Score the newest 14 rows of each daily model's target, taken from :func:`daily_history`.

    Models without 84 weights and targets with under ``min_bars`` bars give no row; nor do
    targets with under 14 rows that have an RSI.
    """
    rows = trend_alignment(history.filter(F.col("n") >= min_bars)).withColumn("trend", F.col("aligned").cast("double"))
    values = F.array(*DAILY_FEATURES)
    bounds = rows.groupBy("symbol").agg(F.array(*(F.min(c) for c in DAILY_FEATURES)).alias("low"),
                                        F.array(*(F.max(c) for c in DAILY_FEATURES)).alias("high"))
    back = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("ts")))
    newest = rows.select(*SERIES, "ts", values.alias("cells")).withColumn("back", back).filter(F.col("back") <= DAILY_ROWS)
    windows = newest.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("ts", "cells"))).alias("rows"))
    usable = models.filter((F.col("timeframe") == "1d") & (F.size("weights") == DAILY_ROWS * len(DAILY_FEATURES)))
    scored = (usable.withColumnRenamed("target", "symbol").join(windows.filter(F.size("rows") == DAILY_ROWS), "symbol")
              .join(bounds, "symbol"))
    total = F.col("bias") + _weighted(F.col("rows.cells"), F.col("low"), F.col("high"), len(DAILY_FEATURES), F.lit(0), F.lit(1))
    last, low, high = F.element_at("rows", -1), F.get("low", F.lit(0)), F.get("high", F.lit(0))
    out = scored.select("model_id", "model", "symbol", last["ts"].alias("ts"), last["cells"][0].alias("current_price"),
                        (total * (high - low) + low).alias("predicted_price"))
    return out.withColumn("signal", threshold_signal(F.col("predicted_price"), F.col("current_price")))


def aligned_forecasts(candles: DataFrame, models: DataFrame) -> DataFrame:
    """Score the newest 60 aligned minutes of each minute model's symbols.

    The timeline holds every time at which any of the symbols has a bar, from the first at
    which all have one; a symbol without a bar keeps its last.  Neither the timeline nor the
    carried values are built beyond the window: a carried value equals an earlier one, so it
    changes no minimum or maximum.
    """
    fields, minutes = len(BAR_FIELDS), candles.filter("timeframe = '1m'")
    symbols = F.array_sort(F.array_distinct("symbols"))
    usable = models.filter("timeframe = '1m'").withColumn("width", F.size(symbols)).filter(
        F.size("weights") == MINUTE_ROWS * fields * F.col("width"))
    members = usable.select("model_id", "width", F.posexplode(symbols).alias("place", "symbol"))

    firsts = minutes.groupBy("symbol").agg(F.min("ts").alias("first"))
    starts = members.join(firsts, "symbol").groupBy("model_id").agg(
        F.max("first").alias("start"), F.count("*").alias("found"), F.first("width").alias("needed")).filter("found = needed")
    members = cut_lineage(members.join(starts.select("model_id", "start"), "model_id"))  # a few rows per model, read thrice

    # Only the newest times of each task are shuffled: Spark applies the rank's limit before it.
    times = members.join(minutes.select("symbol", "ts"), "symbol")
    back = F.dense_rank().over(Window.partitionBy("model_id").orderBy(F.desc("ts")))
    window = (times.filter("ts >= start").select("model_id", "ts").withColumn("back", back).filter(F.col("back") <= MINUTE_ROWS)
              .groupBy("model_id").agg(F.array_sort(F.collect_set("ts")).alias("times")).filter(F.size("times") == MINUTE_ROWS))
    # A symbol's history begins with the bar that holds at the start of the timeline.
    own = times.filter("ts <= start").groupBy("model_id", "symbol").agg(F.max("ts").alias("since"))

    bars = minutes.groupBy("symbol", "ts").agg(F.min_by(F.struct(*BAR_FIELDS), "candle_id").alias("bar"))
    seen = members.join(own, ["model_id", "symbol"]).join(window, "model_id").join(bars, "symbol").filter("ts >= since")
    cells, opening = F.array(*(F.col(f"bar.{c}") for c in BAR_FIELDS)), F.get("times", F.lit(0))
    per_symbol = seen.groupBy("model_id", "symbol").agg(
        F.first("place").alias("place"), F.first("width").alias("width"), F.first("times").alias("times"),
        F.array(*(F.min(f"bar.{c}") for c in BAR_FIELDS)).alias("low"),
        F.array(*(F.max(f"bar.{c}") for c in BAR_FIELDS)).alias("high"),
        F.max_by(cells, F.when(F.col("ts") <= opening, F.col("ts"))).alias("before"),
        F.array_sort(F.collect_list(F.when(F.col("ts") > opening, F.struct("ts", cells.alias("cells"))))).alias("recent"))

    def held(time: Column) -> Column:
        known = F.filter("recent", lambda bar: bar["ts"] <= time)
        return F.coalesce(F.get(known, F.size(known) - 1)["cells"], F.col("before"))

    rows = per_symbol.withColumn("rows", F.transform("times", held)).join(
        usable.select("model_id", "model", "target", "weights", "bias"), "model_id")
    part = _weighted(F.col("rows"), F.col("low"), F.col("high"), fields, F.col("place"), F.col("width"))
    close = F.struct(F.element_at("rows", -1)[_CLOSE].alias("price"), F.get("low", F.lit(_CLOSE)).alias("low"),
                     F.get("high", F.lit(_CLOSE)).alias("high"))
    scored = rows.select("model_id", "model", "target", "bias", F.element_at("times", -1).alias("ts"), part.alias("part"),
                         F.when(F.col("symbol") == F.col("target"), close).alias("close"))
    sums = scored.groupBy("model_id", "model", "target", "ts").agg(
        (F.first("bias") + F.sum("part")).alias("total"), F.first("close", ignorenulls=True).alias("close"))
    out = sums.select("model_id", "model", "target", "ts", F.col("close.price").alias("current_price"),
                      (F.col("total") * (F.col("close.high") - F.col("close.low")) + F.col("close.low")).alias("predicted_price"))
    move, signal = direction_signal(F.col("predicted_price"), F.col("current_price"))
    return out.withColumn("expected_move", move).withColumn("signal", signal)

"""Candle and tick series, selection, history checks and chronology reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import ordinal, running
from candlewick.session import cut_lineage

SERIES = ("symbol", "timeframe")
TICK_SERIES = ("symbol",)


def candle_series(candles: DataFrame) -> DataFrame:
    """One row per ``(symbol, timeframe, ts)`` keeping the smallest ``candle_id``.

    Returns ``symbol, timeframe, ts, candle_id, open, high, low, close, volume``
    plus ``idx`` (0-based position by ``ts``) and ``n`` (series length).
    """
    c = candles.select(
        "symbol",
        "timeframe",
        "ts",
        "candle_id",
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        "volume",
    )
    return cut_lineage(ordinal(c, SERIES, ["ts", "candle_id"], dedup_on="ts"))


def tick_series(ticks: DataFrame, drop_null_price: bool = False, bucket: str = "minute") -> DataFrame:
    """One row per ``tick_id`` (delivered copies are identical), numbered per
    symbol in trade-time order ``(ts, tick_id)``.

    Copies are removed with a plain distinct (a hash aggregate with map-side
    combining), and rows are ranked inside per-minute buckets, so a hot
    symbol's ticks spread over many small window partitions.  The numbered
    series is checkpointed once: the fills, carries and label frames that
    follow read it several times.
    """
    t = ticks.select("tick_id", "symbol", "ts", "price", "size").distinct()
    if drop_null_price:
        t = t.filter(F.col("price").isNotNull())
    return cut_lineage(ordinal(t, TICK_SERIES, ["ts", "tick_id"], bucket=bucket))


def fill_gaps(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Forward fill, then back fill from the first known value, then 0.

    After a forward fill only leading gaps remain, so the backward pass is the
    series' first non-null value, taken from a one-row-per-series table.
    """
    keys = list(keys)
    filled = forward_fill(df, keys, cols)
    firsts = df.groupBy(*keys).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("idx"))).alias(f"_first_{c}") for c in cols]
    )
    out = filled.join(firsts, keys)
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_first_{c}"), F.lit(0.0)))
    return out.drop(*[f"_first_{c}" for c in cols])


def forward_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Carry each column's last non-null value forward; leading nulls stay."""
    specs = {f"_ff_{c}": ("last", F.col(c)) for c in cols}
    out = running(df, keys, specs)
    for c in cols:
        out = out.withColumn(c, F.col(f"_ff_{c}")).drop(f"_ff_{c}")
    return out


def select_bars(
    candles: DataFrame,
    symbols: Sequence[str],
    timeframe: str,
    end: dt.datetime,
    start: dt.datetime | None = None,
    days_back: int | None = None,
) -> DataFrame:
    """Candles of chosen symbols and one timeframe with ``start <= ts < end``.

    The end is always an argument, never the clock; ``days_back`` gives a
    trailing range.  The predicates reach the Parquet scan.
    """
    if start is None:
        if days_back is None:
            raise ValueError("give start or days_back")
        start = end - dt.timedelta(days=days_back)
    return candles.filter(
        F.col("symbol").isin(list(symbols))
        & (F.col("timeframe") == timeframe)
        & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    )


def require_history(candles: DataFrame, min_rows: int = 200) -> DataFrame:
    """Keep every row of series with at least ``min_rows`` distinct bar times."""
    lengths = (
        candles.select(*SERIES, "ts")
        .distinct()
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("_len"))
        .filter(F.col("_len") >= min_rows)
    )
    return candles.join(lengths.select(*SERIES), list(SERIES), "left_semi")


#: Up to this many rows per group, Spark applies a limit by rank before it shuffles.
EARLY_LIMIT = 1000


def series_ends(candles: DataFrame, n: int, newest: bool = False) -> DataFrame:
    """The candles at the ``n`` oldest (``newest``) bar times of each series, with all that share a time.

    Every task leaves out what can't be among them before any row moves, so a large table comes down to a few
    rows per series.  For an ``n`` above ``EARLY_LIMIT`` that isn't possible, and all candles come back.
    """
    if n > EARLY_LIMIT:
        return candles
    by_time = Window.partitionBy(*SERIES).orderBy(F.desc("ts") if newest else F.asc("ts"))
    return candles.withColumn("_rank", F.dense_rank().over(by_time)).filter(F.col("_rank") <= n).drop("_rank")


def first_bars(series: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` oldest bars of each series; ``pos`` is the position by time."""
    return series.filter(F.col("idx") < n).select(
        "symbol", "timeframe", F.col("idx").alias("pos"), "ts", "candle_id", "close"
    )


def latest_bars(series: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` newest bars of each series, numbered oldest first."""
    return series.filter(F.col("idx") >= F.col("n") - n).select(
        "symbol",
        "timeframe",
        (F.col("idx") - F.greatest(F.col("n") - n, F.lit(0))).alias("pos"),
        "ts",
        "candle_id",
        "close",
    )


def timeline_summary(candles: DataFrame) -> DataFrame:
    """Row count, distinct bar times, repeats, first and last time per series."""
    per_ts = candles.groupBy(*SERIES, "ts").agg(F.count(F.lit(1)).alias("_c"))
    return per_ts.groupBy(*SERIES).agg(
        F.sum("_c").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        (F.sum("_c") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def chronological_split(series: DataFrame, fraction: float = 0.8) -> DataFrame:
    """``train`` for the first ``floor(fraction * n)`` rows, else ``validate``."""
    cut = F.floor(F.lit(fraction) * F.col("n"))
    return series.withColumn("split", F.when(F.col("idx") < cut, "train").otherwise("validate"))


def embargo_split(series: DataFrame, fraction: float = 0.8, embargo: int = 5000) -> DataFrame:
    """Train ``[0, S)``, embargo ``[S, S+E)``, validate the rest, ``S = floor(fraction*n)``."""
    cut = F.floor(F.lit(fraction) * F.col("n"))
    return series.withColumn(
        "split",
        F.when(F.col("idx") < cut, "train")
        .when(F.col("idx") < cut + embargo, "embargo")
        .otherwise("validate"),
    )


def sort_timeline(df: DataFrame, keys: Sequence[str] = ("symbol",), time_col: str = "ts") -> DataFrame:
    """Oldest to newest for a sink: range-partitioned, then sorted per partition."""
    order = [*keys, time_col]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


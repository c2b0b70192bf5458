"""Multi-asset alignment: long candles to one timeline and to wide rows.

The as-of alignment needs no range join.  Each candle is repeated for the
numbered times up to its symbol's next one, so the plan is the same for any
number of symbols.  A matrix holds the aligned values of a time in one array,
for the same reason.  Only the pivot, whose result has a column per symbol and
field, grows with the symbols.  The timeline is one series numbered across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import halo, ordinal
from candlewick.session import cut_lineage

FIELDS = ("open", "high", "low", "close", "volume")
#: Times for which a candle is repeated at once.
STRETCH = 4096


def align_assets(candles: DataFrame, symbols: Sequence[str], timeframe: str, fail_on_repeats: bool = False) -> DataFrame:
    """One row per ``(ts, symbol)``: the symbol's latest candle at or before ``ts``.

    Times before every symbol has a candle are left out; if one has none at all, so is everything.
    With ``fail_on_repeats`` a repeated ``(symbol, ts)`` raises instead of keeping the smallest ``candle_id``.
    """
    symbols = sorted(set(symbols))
    fields = [F.col(f"{f}_price").alias(f) if f != "volume" else F.col("volume") for f in FIELDS]
    bar = F.min_by(F.struct(F.col("ts").alias("source_ts"), *fields), "candle_id")
    if fail_on_repeats:
        bar = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("a symbol has two candles at one time"))).otherwise(bar)
    bars = candles.filter((F.col("timeframe") == timeframe) & F.col("symbol").isin(symbols)).groupBy("symbol", "ts").agg(bar.alias("bar"))
    bars = cut_lineage(bars)
    timeline = cut_lineage(ordinal(bars.select("ts").distinct(), [], ["ts"]).select("ts", F.col("idx").alias("at"), F.col("n").alias("times")))
    firsts = bars.groupBy("symbol").agg(F.min("ts").alias("ts")).join(timeline, "ts")
    opening = firsts.agg(F.max("at").alias("at"), F.count("*").alias("found")).first()
    if opening["found"] < len(symbols) or not symbols:
        return bars.select("ts", "symbol", "bar.*").limit(0)

    def until_next(d, w):
        return d.withColumn("until", F.coalesce(F.lead("at").over(w), F.col("times")) - 1)

    held = halo(ordinal(bars.join(timeline, "ts"), ["symbol"], ["ts"]), ["symbol"], until_next, ahead=1)
    held = held.withColumn("at", F.greatest("at", F.lit(opening["at"]))).filter("at <= until")
    # A candle that holds for long is repeated stretch by stretch, never as one long array.
    held = held.withColumn("part", F.explode(F.expr(f"sequence(at div {STRETCH}, until div {STRETCH})")))
    times = F.expr(f"sequence(greatest(at, part * {STRETCH}), least(until, part * {STRETCH} + {STRETCH - 1}))")
    held = held.select("symbol", "bar", F.explode(times).alias("at"))
    return held.join(timeline, "at").select("ts", "symbol", "bar.*")


def pivot_assets(candles: DataFrame, symbols: Sequence[str], timeframe: str,
                 fields: Sequence[str] = FIELDS) -> DataFrame:
    """Long candles to one wide row per time, ``{symbol}_{field}``, field by field
    with symbols sorted; a repeated ``(symbol, ts)`` is an error."""
    symbols = sorted(symbols)
    c = candles.filter((F.col("timeframe") == timeframe) & F.col("symbol").isin(symbols))
    src = {f: (F.col(f"{f}_price") if f != "volume" else F.col("volume")) for f in fields}
    guard = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("a symbol has two candles at one time")))
    wide = c.groupBy("ts").pivot("symbol", symbols).agg(
        *[guard.otherwise(F.first(src[f])).alias(f) for f in fields])
    return wide.select("ts", *[F.col(f"`{s}_{f}`").alias(f"{s}_{f}") for f in fields for s in symbols])


def aligned_matrix(aligned: DataFrame, target: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """One row per time of :func:`align_assets`: ``row``, all values as 32-bit floats, and ``target``'s close.

    Values are ordered field by field, with symbols sorted within each field.
    """
    bar = F.struct("symbol", *[F.col(f).cast("float").alias(f) for f in fields])
    rows = aligned.groupBy("ts").agg(F.sort_array(F.collect_list(bar)).alias("bars"),
                                     F.max(F.when(F.col("symbol") == target, F.col("close"))).cast("float").alias("close"))
    return rows.select("ts", F.concat(*[F.col(f"bars.{f}") for f in fields]).alias("row"), "close")

"""Data-quality reports for declared table rules (not-null, length, uniqueness).

Each report is one aggregation pass: rows are first grouped by the uniqueness
key (map-side combined, so a key repeated on a large share of rows stays
cheap), then the per-group counts are summed.  The result has one row per
rule, present even when nothing breaks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constraint_report(
    df: DataFrame,
    not_null: Sequence[str],
    max_length: dict[str, int],
    unique: Sequence[str],
) -> DataFrame:
    """Violations per rule: ``not_null`` per column, ``max_length`` per column,
    and ``unique`` counting every row whose non-null key occurs more than once."""
    key_cols = list(unique)
    per_key_aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in not_null:
        per_key_aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
    for c, limit in max_length.items():
        per_key_aggs.append(F.count_if(F.char_length(F.col(c)) > limit).alias(f"ml_{c}"))
    grouped = df.groupBy(*key_cols).agg(*per_key_aggs)
    key_ok = F.lit(True)
    for c in key_cols:
        key_ok = key_ok & F.col(c).isNotNull()
    totals = [F.sum(f"nn_{c}").alias(f"nn_{c}") for c in not_null]
    totals += [F.sum(f"ml_{c}").alias(f"ml_{c}") for c in max_length]
    totals.append(F.sum(F.when(key_ok & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)).alias("uq"))
    one = grouped.agg(*totals)
    rules = [f"'not_null', '{c}', nn_{c}" for c in not_null]
    rules += [f"'max_length', '{c}', ml_{c}" for c in max_length]
    rules.append(f"'unique', '{','.join(key_cols)}', uq")
    out = one.selectExpr(f"stack({len(rules)}, {', '.join(rules)}) AS (rule, `column`, violations)")
    return out.select("rule", "column", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


# Declared rules of the stored candle table: every column filled, a timeframe of
# at most 10 characters, and one candle per symbol, timeframe and open time.
CANDLE_NOT_NULL = ("candle_id", "symbol", "ts", "timeframe", "open_price", "high_price", "low_price",
                   "close_price", "volume")
CANDLE_MAX_LENGTH = {"timeframe": 10}
CANDLE_UNIQUE = ("symbol", "timeframe", "ts")

# Declared rules of the trade log: everything filled but the regime, length
# limits of 50, 10 and 20 characters, and a unique trade id.
TRADE_NOT_NULL = ("log_id", "trade_id", "ts", "action", "price", "size", "confidence_score")
TRADE_MAX_LENGTH = {"trade_id": 50, "action": 10, "regime": 20}
TRADE_UNIQUE = ("trade_id",)


def candle_constraints(candles: DataFrame) -> DataFrame:
    return constraint_report(candles, CANDLE_NOT_NULL, CANDLE_MAX_LENGTH, CANDLE_UNIQUE)


def trade_log_constraints(trade_log: DataFrame) -> DataFrame:
    return constraint_report(trade_log, TRADE_NOT_NULL, TRADE_MAX_LENGTH, TRADE_UNIQUE)

"""First-in, first-out settlement of executed trades.

The n-th unit bought of a symbol settles against the n-th unit sold.  Laid end to end,
buys and sells are two rows of intervals over the same line of units, and every stretch
between two neighbouring ends lies in at most one buy and one sell.  Both are found by a
carried scan from the far end, so neither a loop over open lots nor a range join is needed
and a busy symbol is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import halo, ordinal, running
from candlewick.session import cut_lineage

#: Sizes count in whole steps of this many to a unit, so that they add up exactly.
STEPS = 100_000_000
#: Average number of trades whose units are ranked together.
RANKED_TRADES = 4096


def executed_trades(log: DataFrame) -> DataFrame:
    """Buys and sells of a trade log with a price and a size, each ``trade_id`` once (its smallest ``log_id``)."""
    own = F.when(F.col("trade_id").isNull(), F.col("log_id"))  # records without an id are trades of their own
    first = F.min_by(F.struct("symbol", "ts", "action", "price", "size", "regime"), "log_id")
    rows = log.groupBy("trade_id", own.alias("own")).agg(F.min("log_id").alias("log_id"), first.alias("r")).select("log_id", "r.*")
    action = F.lower(F.trim("action"))
    valid = action.isin("buy", "sell") & (F.col("price") > 0) & (F.col("size") > 0)
    steps = (F.col("size").cast("decimal(28,8)") * STEPS).cast("decimal(28,0)")
    return rows.filter(valid).select("log_id", "symbol", "ts", "price", "regime", (action == "buy").alias("buy"), steps.alias("steps"))


def settled_stretches(trades: DataFrame) -> DataFrame:
    """``symbol, steps, bought, sold``: consecutive units with the buy and the sell they belong to.

    One of the two is null while the units are open.  Both are structs of the trade's
    position in the symbol's log (``at``), its regime and its price.
    """
    placed = ordinal(trades.filter("steps > 0"), ["symbol"], ["ts", "log_id"])
    totals = running(placed, ["symbol"], {"buys": ("sum", F.when(F.col("buy"), F.col("steps"))),
                                          "sells": ("sum", F.when(~F.col("buy"), F.col("steps")))})
    # From the symbol's last unit to its first: positions count down to 0.
    back = -F.when(F.col("buy"), F.col("buys")).otherwise(F.col("sells"))
    ends = cut_lineage(totals.select("symbol", "buy", "steps", back.alias("back"),
                                     F.struct(F.col("idx").alias("at"), "regime", "price").alias("trade")))
    widths = ends.groupBy("symbol").agg((F.avg(F.col("steps").cast("double")) * RANKED_TRADES).alias("width"))
    bucket = F.floor(F.col("back").cast("double") / F.col("width"))
    ranked = cut_lineage(ordinal(ends.join(widths, "symbol"), ["symbol"], ["back", "buy"], bucket=bucket))
    owned = running(ranked, ["symbol"], {"bought": ("last", F.when(F.col("buy"), F.col("trade"))),
                                         "sold": ("last", F.when(~F.col("buy"), F.col("trade")))})

    def lengths(d, w):
        return d.withColumn("steps", F.coalesce(F.lead("back").over(w), F.lit(0)) - F.col("back"))

    return halo(owned, ["symbol"], lengths, ahead=1).filter("steps > 0").select("symbol", "steps", "bought", "sold")


def settle_trades(log: DataFrame) -> DataFrame:
    """Per symbol and regime: trades, settled units, their profit, and open units (negative if sold).

    Units count for the regime of the trade that opened them, the earlier of the two.  A
    null regime is one of its own.
    """
    trades = cut_lineage(executed_trades(log))
    stretches = settled_stretches(trades)
    units = F.col("steps").cast("double") / STEPS
    both = F.col("bought").isNotNull() & F.col("sold").isNotNull()
    side = F.when(F.col("sold").isNull(), F.col("steps")).otherwise(-F.col("steps"))
    parts = stretches.select(
        "symbol", F.least("bought", "sold")["regime"].alias("regime"), F.lit(0).alias("trade"),
        F.when(both, F.col("steps")).alias("settled"),
        F.when(both, units * (F.col("sold.price") - F.col("bought.price"))).alias("profit"),
        F.when(~both, side).alias("open"))
    rows = parts.unionByName(trades.select("symbol", "regime", F.lit(1).alias("trade")), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    return rows.groupBy("symbol", "regime").agg(
        F.sum("trade").alias("trades"), (total("settled") / STEPS).alias("settled"), total("profit").alias("profit"),
        (total("open") / STEPS).alias("open_units"))

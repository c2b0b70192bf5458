"""Forecast bookkeeping: latest scores, realised next prices and error reports.

A forecast row scores one bar of one model series.  Bars can be scored again
later; the newest score (latest ``scored_at``, then largest ``forecast_id``)
wins.  Each kept forecast is compared with the next kept bar's current price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import halo, ordinal

MODEL = ("model",)


def latest_scores(forecasts: DataFrame) -> DataFrame:
    """One row per ``(model, ts)``: the newest score of that bar."""
    cols = ["forecast_id", "symbol", "scored_at", "current_price", "predicted_price"]
    best = F.max_by(F.struct(*cols), F.struct("scored_at", "forecast_id"))
    return forecasts.groupBy("model", "ts").agg(best.alias("_b")).select("model", "ts", "_b.*")


def with_actual(kept: DataFrame) -> DataFrame:
    """Add ``actual``: the next kept bar's current price in the model's ts order."""
    d = ordinal(kept, MODEL, ["ts"])

    def build(x, w):
        return x.withColumn("actual", F.lead("current_price").over(w))

    return halo(d, MODEL, build, ahead=1)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per model: rows used, mean squared and absolute error, direction hit rate."""
    d = with_actual(latest_scores(forecasts))
    used = F.col("predicted_price").isNotNull() & F.col("actual").isNotNull()
    err = F.col("predicted_price") - F.col("actual")
    hit = (F.col("predicted_price") - F.col("current_price") > 0) == (F.col("actual") - F.col("current_price") > 0)
    return d.groupBy("model").agg(
        F.count_if(used).alias("n"),
        F.avg(F.when(used, err * err)).alias("mse"),
        F.avg(F.when(used, F.abs(err))).alias("mae"),
        F.avg(F.when(used, hit.cast("double"))).alias("hit_rate"),
    )


def regression_loss(forecasts: DataFrame, batch_size: int = 2048) -> DataFrame:
    """Per model: plain MSE, and the mean of per-batch MSEs over used rows in ts order."""
    d = with_actual(latest_scores(forecasts))
    models = d.select("model").distinct()
    used = d.filter(F.col("predicted_price").isNotNull() & F.col("actual").isNotNull())
    used = used.withColumn("_sq", (F.col("predicted_price") - F.col("actual")) ** 2).select("model", "ts", "_sq")
    used = ordinal(used, MODEL, ["ts"])
    per_batch = used.groupBy("model", F.expr(f"idx div {batch_size}").alias("_batch")).agg(
        F.avg("_sq").alias("_bm"), F.sum("_sq").alias("_bs"), F.count(F.lit(1)).alias("_bn")
    )
    per_model = per_batch.groupBy("model").agg(
        F.sum("_bn").alias("n"),
        (F.sum("_bs") / F.sum("_bn")).alias("mse"),
        F.avg("_bm").alias("batched_mse"),
    )
    return models.join(per_model, "model", "left").select(
        "model", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mse", "batched_mse"
    )


def newest_forecast(forecasts: DataFrame) -> DataFrame:
    """Per model, the score of its newest bar (latest ``scored_at``, then largest id)."""
    cols = ["symbol", "ts", "current_price", "predicted_price"]
    best = F.max_by(F.struct(*cols), F.struct("ts", "scored_at", "forecast_id"))
    return forecasts.groupBy("model").agg(best.alias("_b")).select("model", "_b.*")

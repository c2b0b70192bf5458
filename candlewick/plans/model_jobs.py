"""Model jobs: fit next-close and barrier-label models on sample windows,
score windows with a supplied model, and report and compare classification metrics."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import datasets, models, scaling, supplied
from candlewick.operators.bars import SERIES
from candlewick.operators.portfolio import threshold_signal
from candlewick.plans.indicator_jobs import load_series
from candlewick.session import checkpoint_dir
from candlewick.sources.tables import read_table

SIX = ["close", "open", "high", "low", "volume", "change"]


def _regression_samples(spark, tables_dir) -> DataFrame:
    return datasets.regression_dataset(load_series(spark, tables_dir))


def fit_price_model(spark, tables_dir):
    """Fit on training windows; predict each validation window's scaled next close."""
    samples = _regression_samples(spark, tables_dir)
    model = models.fit_price_model(samples.filter(F.col("split") == "train"))
    scored = models.predict_price(model, samples.filter(F.col("split") == "validate"))
    return scored.select("symbol", "timeframe", "sample_idx", F.col("y").cast("double"), "prediction")


def fit_price_model_job(spark, tables_dir, model_path: str) -> dict:
    """Fit, save the model and report validation MSE next to the persistence baseline."""
    samples = _regression_samples(spark, tables_dir)
    model = models.fit_price_model(samples.filter(F.col("split") == "train"))
    model.write().overwrite().save(model_path)
    scored = models.predict_price(model, samples.filter(F.col("split") == "validate"))
    row = scored.agg(F.avg((F.col("prediction") - F.col("y")) ** 2).alias("mse"),
                     F.avg((models.last_close(F.col("x")) - F.col("y")) ** 2).alias("persistence_mse")).first()
    return row.asDict()


def _barrier_samples(spark, tables_dir, embargo: int) -> DataFrame:
    return datasets.barrier_dataset(load_series(spark, tables_dir), "change", "minmax", embargo=embargo)


def fit_barrier_model(spark, tables_dir, embargo: int = 5000, weighted: bool = False):
    """Fit a three-class model on training windows; class probabilities for validation windows."""
    samples = _barrier_samples(spark, tables_dir, embargo)
    model = models.fit_barrier_model(samples.filter(F.col("split") == "train"), weighted=weighted)
    scored = models.predict_barrier(model, samples.filter(F.col("split") == "validate"))
    return scored.select("symbol", "timeframe", "sample_idx", "y", "p0", "p1", "p2", "predicted")


def fit_barrier_model_job(spark, tables_dir, model_path: str, embargo: int = 5000, weighted: bool = False) -> dict:
    """Fit, save the model, and report validation accuracy (percent) and mean cross-entropy."""
    samples = _barrier_samples(spark, tables_dir, embargo)
    model = models.fit_barrier_model(samples.filter(F.col("split") == "train"), weighted=weighted)
    model.write().overwrite().save(model_path)
    scored = models.predict_barrier(model, samples.filter(F.col("split") == "validate"))
    logits = F.transform(F.array("p0", "p1", "p2"), lambda p: F.log(p))
    m = models.classification_metrics(scored, [], logits, F.col("y")).first()
    return m.asDict() if m else {}


def classification_metrics(spark, tables_dir, embargo: int = 90, weighted: bool = True):
    """Per series: arg-max accuracy and cross-entropy, class-weighted if asked, on validation windows.

    Windows span 60 bars and labels look 30 ahead, so 90 bars between the splits keep them apart.
    """
    samples = _barrier_samples(spark, tables_dir, embargo)
    train = samples.filter(F.col("split") == "train")
    model = models.fit_barrier_model(train, weighted=weighted)
    scored = models.predict_barrier(model, samples.filter(F.col("split") == "validate"))
    if weighted:
        from candlewick.operators.labels import class_weights

        w = class_weights(train.withColumn("label", F.col("y")), [])
        scored = scored.join(w.select(F.col("label").alias("y"), "weight"), "y", "left")
    logits = F.transform(F.array("p0", "p1", "p2"), lambda p: F.log(p))
    return models.classification_metrics(scored, SERIES, logits, F.col("y"),
                                         F.coalesce(F.col("weight"), F.lit(1.0)) if weighted else None)


def score_sequences(spark, tables_dir, model=None):
    """Score every regression window with a linear model in Arrow batches.

    Without a ``model`` one is fitted on the training windows first.
    """
    samples = _regression_samples(spark, tables_dir)
    model = model or models.fit_price_model(samples.filter(F.col("split") == "train"))
    make = models.linear_predict_fn(model.coefficients.toArray(), model.intercept,
                                    offset_index=(60 - 1) * len(SIX))
    scored = models.score_sequences(samples, make, input_size=60 * len(SIX))
    return scored.select("symbol", "timeframe", "split", "sample_idx", "ts", "prediction")


def latest_forecast(spark, tables_dir, band: float = 0.005, length: int = 60, fraction: float = 0.8, model=None):
    """Newest 60-bar window of each series scored with a price model, fitted first if none is given.

    Gives the current close, the predicted next close (unscaled with the
    training bounds) and a banded BUY/SELL/HOLD signal.
    """
    series = load_series(spark, tables_dir)
    if model is None:
        samples = datasets.regression_dataset(series, fraction, length)
        model = models.fit_price_model(samples.filter(F.col("split") == "train"))
    d = series.withColumn("change", F.col("close") - F.col("open")).withColumn("current_price", F.col("close"))
    cut = F.floor(F.lit(fraction) * F.col("n"))
    stats = scaling.fit_minmax(d, SERIES, SIX, where=F.col("idx") < cut)
    scaled = scaling.scale_minmax(d.filter(F.col("idx") >= F.col("n") - length), stats, SERIES, SIX)
    newest = datasets.with_windows(scaled, SERIES, SIX, length).filter(
        (F.col("idx") == F.col("n") - 1) & (F.col("n") >= length))
    scored = models.predict_price(model, newest)
    out = scaling.unscale(scored, stats, SERIES, "close", "prediction", "predicted_price")
    return out.select("symbol", "timeframe", "ts", "current_price", "predicted_price",
                      threshold_signal(F.col("predicted_price"), F.col("current_price"), band).alias("signal"))


def compare_barrier_models(spark, tables_dir):
    """Accuracy and losses of every barrier model on its landed validation scores."""
    return models.compare_models(read_table(spark, tables_dir, "barrier_scores"))


def daily_forecast(spark, tables_dir):
    """Current and predicted price and a banded signal from every supplied daily model.

    Models whose symbol has too little history are written to a table of their own, which a warning names.
    """
    history = supplied.daily_history(read_table(spark, tables_dir, "candle_history"))
    supplied_models = read_table(spark, tables_dir, "forecast_models")
    skipped = f"{checkpoint_dir(spark).rstrip('/')}/daily-forecast-gaps-{uuid.uuid4().hex}"
    supplied.short_histories(history, supplied_models).write.parquet(skipped)
    count = spark.read.parquet(skipped).count()
    if count:
        warnings.warn(f"daily models skipped for too little history: {count}, listed in {skipped}", stacklevel=2)
    return supplied.daily_forecasts(history, supplied_models)


def daily_forecast_gaps(spark, tables_dir):
    """The supplied daily models whose symbol has too little history for a forecast."""
    history = supplied.daily_history(read_table(spark, tables_dir, "candle_history"))
    return supplied.short_histories(history, read_table(spark, tables_dir, "forecast_models"))


def multi_asset_forecast(spark, tables_dir):
    """Current and predicted price of every supplied minute model's target, with BUY or SELL."""
    return supplied.aligned_forecasts(read_table(spark, tables_dir, "candle_history"),
                                      read_table(spark, tables_dir, "forecast_models"))


# ---------------------------------------------------------------- SQL statements of the same results
# Plain SQL (DuckDB dialect) stating what the jobs above return; tests run them beside the jobs and compare.

COMPARE_BARRIER_MODELS_SQL = """
WITH last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model, sample_idx ORDER BY score_id DESC) AS rn
        FROM barrier_scores
        WHERE label IN (0, 1, 2) AND len(logits) = 3 AND len(list_filter(logits, lambda z: z IS NOT NULL)) = 3)
    WHERE rn = 1),
scored AS (
    SELECT model, label, list_position(logits, list_max(logits)) - 1 = label AS hit,
           ln(exp(logits[1]) + exp(logits[2]) + exp(logits[3])) - logits[label + 1] AS loss,
           (row_number() OVER (PARTITION BY model ORDER BY sample_idx) - 1) // 1024 AS batch
    FROM last),
by_label AS (
    SELECT model, avg(m) AS balanced_loss FROM (SELECT model, avg(loss) AS m FROM scored GROUP BY model, label) GROUP BY model),
by_batch AS (
    SELECT model, avg(m) AS batch_loss FROM (SELECT model, avg(loss) AS m FROM scored GROUP BY model, batch) GROUP BY model)
SELECT model, count(*) AS samples, 100.0 * count(*) FILTER (hit) / count(*) AS accuracy, avg(loss) AS loss,
       any_value(balanced_loss) AS balanced_loss, any_value(batch_loss) AS batch_loss
FROM scored JOIN by_label USING (model) JOIN by_batch USING (model)
GROUP BY model
"""

DAILY_FORECAST_SQL = """
WITH RECURSIVE bars AS (
    SELECT symbol, ts, close_price AS c, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY candle_id) AS rn
          FROM candle_history WHERE timeframe = '1d')
    WHERE rn = 1 AND ts > (SELECT max(ts) FROM candle_history WHERE timeframe = '1d') - INTERVAL 250 DAY),
averages AS (
    SELECT symbol, k, c AS a, c AS b, c AS d FROM bars WHERE k = 1
    UNION ALL
    SELECT x.symbol, x.k, x.c * 2 / 11 + p.a * 9 / 11, x.c * 2 / 51 + p.b * 49 / 51, x.c * 2 / 201 + p.d * 199 / 201
    FROM averages p JOIN bars x ON x.symbol = p.symbol AND x.k = p.k + 1),
changes AS (
    SELECT *, coalesce(c - lag(c) OVER (PARTITION BY symbol ORDER BY k), 0) AS change FROM bars),
sums AS (
    SELECT *, sum(greatest(change, 0)) OVER w AS g, sum(greatest(-change, 0)) OVER w AS l
    FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY k ROWS 13 PRECEDING)),
features AS (
    SELECT symbol, ts, c, a, b, d, 100 * g / (g + l) AS rsi,
           CASE WHEN c > a AND a > b AND b > d AND 100 * g / (g + l) > 50 THEN 1.0 ELSE 0.0 END AS trend,
           row_number() OVER (PARTITION BY symbol ORDER BY k DESC) AS back
    FROM sums JOIN averages USING (symbol, k) WHERE k >= 14 AND g + l > 0 AND n >= 200),
cells AS (
    SELECT symbol, ts, c, back, unnest([0, 1, 2, 3, 4, 5]) AS field, unnest([c, a, b, d, rsi, trend]) AS v FROM features),
scaled AS (
    SELECT *, min(v) OVER w AS low, max(v) OVER w AS high FROM cells WINDOW w AS (PARTITION BY symbol, field)),
scored AS (
    SELECT model_id, any_value(model) AS model, symbol, max(ts) AS ts, max_by(c, ts) AS current_price,
           any_value(bias) + sum(weights[(14 - back) * 6 + field + 1] * (v - low) / coalesce(nullif(high - low, 0), 1)) AS s,
           max(low) FILTER (field = 0) AS low, max(high) FILTER (field = 0) AS high
    FROM forecast_models JOIN scaled ON symbol = target
    WHERE timeframe = '1d' AND len(weights) = 84 AND back <= 14
    GROUP BY model_id, symbol HAVING count(*) = 84)
SELECT model_id, model, symbol, ts, current_price, s * (high - low) + low AS predicted_price,
       CASE WHEN s * (high - low) + low > 1.005 * current_price THEN 'BUY'
            WHEN s * (high - low) + low < 0.995 * current_price THEN 'SELL' ELSE 'HOLD' END AS signal
FROM scored
"""

MULTI_ASSET_FORECAST_SQL = """
WITH members AS (
    SELECT model_id, unnest(list_sort(list_distinct(symbols))) AS symbol, len(list_distinct(symbols)) AS width
    FROM forecast_models WHERE timeframe = '1m'),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY symbol) - 1 AS place FROM members),
bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY candle_id) AS rn
                   FROM candle_history WHERE timeframe = '1m')
    WHERE rn = 1),
times AS (
    SELECT DISTINCT model_id, ts FROM members JOIN bars USING (symbol)),
carried AS (
    SELECT t.model_id, t.ts, p.symbol, p.place, p.width,
           last_value(open_price IGNORE NULLS) OVER w AS o, last_value(high_price IGNORE NULLS) OVER w AS h,
           last_value(low_price IGNORE NULLS) OVER w AS l, last_value(close_price IGNORE NULLS) OVER w AS c,
           last_value(volume IGNORE NULLS) OVER w AS v
    FROM times t JOIN placed p USING (model_id) LEFT JOIN bars b ON b.symbol = p.symbol AND b.ts = t.ts
    WINDOW w AS (PARTITION BY t.model_id, p.symbol ORDER BY t.ts)),
complete AS (
    SELECT *, count(o) OVER (PARTITION BY model_id, ts) AS known FROM carried),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY model_id ORDER BY ts DESC) AS back FROM complete WHERE known = width),
cells AS (
    SELECT model_id, ts, symbol, place, width, back, unnest([0, 1, 2, 3, 4]) AS field, unnest([o, h, l, c, v]) AS x FROM ranked),
scaled AS (
    SELECT *, min(x) OVER w AS low, max(x) OVER w AS high FROM cells WINDOW w AS (PARTITION BY model_id, symbol, field)),
scored AS (
    SELECT model_id, any_value(model) AS model, any_value(target) AS target, max(ts) AS ts,
           any_value(bias) + sum(weights[((60 - back) * 5 + field) * width + place + 1]
                                 * (x - low) / coalesce(nullif(high - low, 0), 1)) AS s,
           max(x) FILTER (symbol = target AND field = 3 AND back = 1) AS current_price,
           max(low) FILTER (symbol = target AND field = 3) AS low, max(high) FILTER (symbol = target AND field = 3) AS high
    FROM forecast_models JOIN scaled USING (model_id)
    WHERE back <= 60 AND len(weights) = 300 * width
    GROUP BY model_id, width HAVING count(*) = 300 * width)
SELECT model_id, model, target, ts, current_price, s * (high - low) + low AS predicted_price,
       s * (high - low) + low - current_price AS expected_move,
       CASE WHEN s * (high - low) + low > current_price THEN 'BUY' ELSE 'SELL' END AS signal
FROM scored
"""

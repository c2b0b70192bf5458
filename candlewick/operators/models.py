"""Model fitting and scoring over sequence samples.

Fitting uses MLlib on flattened windows: a regularised linear regressor for
the next close (learning the move from the window's last close, so shrinkage
falls back to the persistence forecast) and a multinomial logistic model for
barrier labels, optionally with balanced class weights.  Scoring a supplied
model runs through ``predict_batch_udf`` in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.labels import class_weights
from candlewick.operators.series import ordinal


def flat_features(x: Column) -> Column:
    """A window ``array<array<float>>`` as one MLlib vector, row-major."""
    return array_to_vector(F.flatten(x).cast("array<double>"))


def last_close(x: Column) -> Column:
    """Scaled close (first feature) of the window's newest row."""
    return F.element_at(x, -1)[0].cast("double")


def fit_price_model(train: DataFrame, reg: float = 0.05):
    """Regularised linear model of ``y - last close`` on the flattened window."""
    d = train.select(flat_features(F.col("x")).alias("features"),
                     (F.col("y").cast("double") - last_close(F.col("x"))).alias("label"))
    return LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=True).fit(d)


def predict_price(model, samples: DataFrame) -> DataFrame:
    """Adds ``prediction``: last close plus the modelled move."""
    d = samples.withColumn("features", flat_features(F.col("x")))
    out = model.transform(d)
    return out.withColumn("prediction", F.col("prediction") + last_close(F.col("x"))).drop("features")


def fit_barrier_model(train: DataFrame, weighted: bool = False, keys: Sequence[str] = (), reg: float = 0.1):
    """Multinomial logistic model of the barrier label ``y``; balanced weights optional."""
    d = train.select(*keys, flat_features(F.col("x")).alias("features"), F.col("y").cast("double").alias("label"))
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=100)
    if weighted:
        w = class_weights(train.withColumn("label", F.col("y")), [])
        d = d.join(w.select(F.col("label").cast("double").alias("label"), "weight"), "label")
        lr = lr.setWeightCol("weight")
    return lr.fit(d)


def predict_barrier(model, samples: DataFrame) -> DataFrame:
    """Adds ``p0, p1, p2`` and ``predicted`` (the most likely label, lowest on ties)."""
    d = model.transform(samples.withColumn("features", flat_features(F.col("x"))))
    p = vector_to_array(F.col("probability"))
    d = d.withColumn("_p", p)
    return d.select(
        *samples.columns,
        F.col("_p")[0].alias("p0"), F.col("_p")[1].alias("p1"), F.col("_p")[2].alias("p2"),
        (F.array_position(F.col("_p"), F.array_max("_p")) - 1).cast("int").alias("predicted"),
    )


def loss_and_hit(logits: Column, label: Column) -> tuple[Column, Column]:
    """Cross-entropy of a sample, and whether its largest logit (the lowest label on ties) is the label's."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))
    return lse - F.element_at(logits, label.cast("int") + 1), (F.array_position(logits, m) - 1) == label


def classification_metrics(scored: DataFrame, keys: Sequence[str], logits: Column, label: Column,
                           weight: Column | None = None) -> DataFrame:
    """Arg-max accuracy in percent and mean (optionally weighted) cross-entropy of logits."""
    loss, hit = loss_and_hit(logits, label)
    w = weight if weight is not None else F.lit(1.0)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (100 * F.avg(hit.cast("double"))).alias("accuracy_pct"),
        (F.sum(w * loss) / F.sum(w)).alias("cross_entropy"),
    )


def compare_models(scores: DataFrame, batch_size: int = 1024, classes: int = 3) -> DataFrame:
    """Per model: samples, accuracy in percent, mean loss, its mean over labels and its mean over batches.

    ``scores`` holds ``score_id, model, sample_idx, label, logits``.  Rows without a valid label or
    without a number for every class are left out; of a sample's others the last scored counts.
    Batches are consecutive samples.
    """
    numbers = F.forall("logits", lambda z: z.isNotNull() & ~F.isnan(z))
    valid = scores.filter(F.col("label").between(0, classes - 1) & (F.size("logits") == classes) & numbers)
    last = valid.groupBy("model", "sample_idx").agg(F.max_by(F.struct("label", "logits"), "score_id").alias("last"))
    loss, hit = loss_and_hit(F.col("last.logits"), F.col("last.label"))
    rows = last.select("model", "sample_idx", F.col("last.label").alias("label"), loss.alias("loss"), hit.alias("hit"))
    rows = ordinal(rows, ["model"], ["sample_idx"], bucket=F.floor(F.col("sample_idx") / 65536))
    of = lambda k: F.col("label") == k
    batches = rows.groupBy("model", F.expr(f"idx div {batch_size}").alias("batch")).agg(
        F.count("*").alias("n"), F.sum("loss").alias("sum"), F.count_if("hit").alias("hits"),
        *(F.count_if(of(k)).alias(f"n{k}") for k in range(classes)),
        *(F.sum(F.when(of(k), F.col("loss"))).alias(f"sum{k}") for k in range(classes)))
    means = F.filter(F.array(*(F.try_divide(F.sum(f"sum{k}"), F.sum(f"n{k}")) for k in range(classes))), lambda x: x.isNotNull())
    return batches.groupBy("model").agg(
        F.sum("n").alias("samples"), (100 * F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.sum("sum") / F.sum("n")).alias("loss"),
        (F.aggregate(means, F.lit(0.0), lambda acc, x: acc + x) / F.size(means)).alias("balanced_loss"),
        F.avg(F.col("sum") / F.col("n")).alias("batch_loss"))


def score_sequences(samples: DataFrame, make_predict_fn: Callable, input_size: int, outputs: int = 1,
                    batch_size: int = 1024) -> DataFrame:
    """Apply a supplied model to each window in Arrow batches.

    ``make_predict_fn()`` returns ``f(batch) -> array`` where ``batch`` is a
    ``[rows, input_size]`` array of flattened windows; one output gives
    ``prediction`` (double), three give ``logits`` (array of doubles).
    """
    from candlewick.session import ship_package

    ship_package(samples.sparkSession)
    if outputs == 1:
        rtype = T.DoubleType()
    else:
        rtype = T.ArrayType(T.DoubleType())
    udf = predict_batch_udf(make_predict_fn, return_type=rtype, batch_size=batch_size,
                            input_tensor_shapes=[[input_size]])
    name = "prediction" if outputs == 1 else "logits"
    return samples.withColumn(name, udf(F.flatten(F.col("x")).cast("array<float>")))


def linear_predict_fn(coefficients: Sequence[float], intercept: float, offset_index: int | None = None):
    """A ``make_predict_fn`` for a linear model; ``offset_index`` adds that input
    (the window's last close) to each prediction."""
    import numpy as np

    coef = np.asarray(coefficients, dtype="float64")

    def make():
        def predict(batch):
            out = batch.astype("float64") @ coef + intercept
            if offset_index is not None:
                out = out + batch[:, offset_index]
            return out

        return predict

    return make

"""Fitted scalers: per-series, per-feature statistics and their application.

Statistics are one small row per series and feature (``stats`` schema:
keys, ``feature``, ``n``, ``min``, ``max``, ``mean``, ``std``), fitted with a
single grouped aggregation and joined back on the series keys.  Fitting and
applying are separate, so a scaler fitted on training rows never sees the
validation rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-7


def _long(wide: DataFrame, keys: Sequence[str], features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Unpivot ``{stat}__{feature}`` columns into one row per feature."""
    rows = ", ".join(
        f"'{f}', " + ", ".join(f"`{s}__{f}`" for s in stats) for f in features
    )
    return wide.selectExpr(*[f"`{k}`" for k in keys],
                           f"stack({len(features)}, {rows}) AS (feature, {', '.join(stats)})")


def fit_minmax(df: DataFrame, keys: Sequence[str], features: Sequence[str], where: Column | None = None) -> DataFrame:
    """``n``, ``min`` and ``max`` per series and feature over the rows in ``where``."""
    w = where if where is not None else F.lit(True)
    aggs = [F.count_if(w).alias("n")]
    for f in features:
        aggs += [F.min(F.when(w, F.col(f))).alias(f"min__{f}"), F.max(F.when(w, F.col(f))).alias(f"max__{f}")]
    wide = df.groupBy(*keys).agg(*aggs)
    wide = wide.withColumns({f"n__{f}": F.col("n") for f in features})
    return _long(wide, keys, features, ["n", "min", "max"])


def fit_zscore(df: DataFrame, keys: Sequence[str], features: Sequence[str], where: Column | None = None) -> DataFrame:
    """``n``, ``mean`` and population ``std`` per series and feature over ``where`` rows."""
    df = df.withColumn("_fits", where if where is not None else F.lit(True))  # tested once a row, not per feature
    w = F.col("_fits")
    aggs = [F.count_if(w).alias("n")]
    for f in features:
        x = F.when(w, F.col(f))
        aggs += [F.avg(x).alias(f"mean__{f}"), F.stddev_pop(x).alias(f"std__{f}")]
    wide = df.groupBy(*keys).agg(*aggs)
    wide = wide.withColumns({f"n__{f}": F.col("n") for f in features})
    return _long(wide, keys, features, ["n", "mean", "std"])


def fit_weighted_zscore(df: DataFrame, keys: Sequence[str], features: Sequence[str], weight: Column) -> DataFrame:
    """Weighted mean and population std (two passes, no cancellation)."""
    d = df.withColumn("_w", weight).filter(F.col("_w") > 0)
    first = d.groupBy(*keys).agg(
        F.sum("_w").alias("_sw"),
        *[(F.sum(F.col("_w") * F.col(f)) / F.sum("_w")).alias(f"mean__{f}") for f in features],
    )
    second = d.join(first, list(keys)).groupBy(*keys).agg(
        F.first("_sw").alias("_sw"),
        *[F.first(f"mean__{f}").alias(f"mean__{f}") for f in features],
        *[F.sqrt(F.sum(F.col("_w") * (F.col(f) - F.col(f"mean__{f}")) ** 2) / F.sum("_w")).alias(f"std__{f}")
          for f in features],
    )
    for f in features:
        second = second.withColumn(f"weight__{f}", F.col("_sw").cast("long"))
    return _long(second, keys, features, ["weight", "mean", "std"])


def _wide(stats: DataFrame, keys: Sequence[str], features: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per series with ``{col}__{feature}`` columns."""
    aggs = [F.max(F.when(F.col("feature") == f, F.col(c))).alias(f"_{c}__{f}") for f in features for c in cols]
    return stats.groupBy(*keys).agg(*aggs)


def scale_minmax(df: DataFrame, stats: DataFrame, keys: Sequence[str], features: Sequence[str],
                 eps: float = EPS, zero_range: str = "eps") -> DataFrame:
    """``(x - min) / (max - min + eps)``; with ``zero_range="one"`` the divisor is
    ``max - min`` or 1 when that is 0, with ``"null"`` it is null when 0."""
    d = df.join(_wide(stats, keys, features, ["min", "max"]), list(keys))
    for f in features:
        lo, hi = F.col(f"_min__{f}"), F.col(f"_max__{f}")
        rng = hi - lo
        if zero_range == "one":
            den = F.when(rng == 0, F.lit(1.0)).otherwise(rng)
        elif zero_range == "null":
            den = F.when(rng != 0, rng)
        else:
            den = rng + eps
        d = d.withColumn(f, (F.col(f) - lo) / den)
    return d.drop(*[c for c in d.columns if c.startswith(("_min__", "_max__"))])


def scale_zscore(df: DataFrame, stats: DataFrame, keys: Sequence[str], features: Sequence[str],
                 eps: float = EPS) -> DataFrame:
    """``(x - mean) / (std + eps)``."""
    d = df.join(_wide(stats, keys, features, ["mean", "std"]), list(keys))
    d = d.withColumns({f: (F.col(f) - F.col(f"_mean__{f}")) / (F.col(f"_std__{f}") + eps) for f in features})
    return d.drop(*[c for c in d.columns if c.startswith(("_mean__", "_std__"))])


def unscale(df: DataFrame, stats: DataFrame, keys: Sequence[str], feature: str, col: str, out: str) -> DataFrame:
    """Map a scaled value back with the feature's bounds: ``y * (max - min) + min``."""
    bounds = stats.filter(F.col("feature") == feature).select(*keys, F.col("min").alias("_lo"),
                                                              F.col("max").alias("_hi"))
    d = df.join(bounds, list(keys))
    return d.withColumn(out, F.col(col) * (F.col("_hi") - F.col("_lo")) + F.col("_lo")).drop("_lo", "_hi")

"""Sequence datasets: labelled, split and scaled fixed-length windows.

Rows are scaled first and windows are built last, because a window of ``L``
rows multiplies the data by ``L``.  A window is ``collect_list`` over a
bounded ``rowsBetween(-(L-1), 0)`` frame inside row blocks, so a long series
still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators import labels as lab
from candlewick.operators import scaling
from candlewick.operators.bars import SERIES
from candlewick.operators.carried import carry
from candlewick.operators.frames import finite_or_zero
from candlewick.operators.series import halo, ordinal
from candlewick.operators.stops import parabolic_sar
from candlewick.session import cut_lineage

BAR_FEATURES = ("close", "open", "high", "low", "volume")
SEQ = 60
FLOATS = "array<array<float>>"
#: Bars before its own that any sliding indicator looks at, at most.
REACH = 80


def with_windows(df: DataFrame, keys: Sequence[str], features: Sequence[str], length: int = SEQ,
                 out: str = "x", extra=None) -> DataFrame:
    """Add ``x``: the ``length`` rows ending at each row, oldest first, as float arrays.

    ``extra(frame, w)`` may add more columns in the same pass (``lead`` of a
    target, for example, which needs one row of look-ahead).
    """

    def build(d, w):
        d = d.withColumn(out, F.collect_list("_row").over(w.rowsBetween(-(length - 1), 0)))
        return extra(d, w) if extra else d

    # Rows become floats before the shuffle: a window holds each value ``length`` times.
    rows = df.withColumn("_row", F.array(*[F.col(f).cast("float") for f in features]))
    return halo(rows, keys, build, back=length - 1, ahead=1 if extra else 0).withColumn(
        out, F.col(out).cast(FLOATS)).drop("_row")


def barrier_dataset(series: DataFrame, volatility: str = "change", scaler: str = "minmax",
                    length: int = SEQ, horizon: int = 30, pt: float = 2.0, sl: float = 2.0,
                    fraction: float = 0.8, embargo: int = 5000, indicators: bool = False,
                    keys: Sequence[str] = SERIES) -> DataFrame:
    """Labelled, embargoed, scaled windows for a three-class barrier model.

    Features are close, open, high, low, volume, change and the 100-row
    volatility (of ``change`` or of returns), plus the indicator set when
    ``indicators`` is true.  With ``n`` samples and ``S = floor(fraction*n)``,
    samples below ``S`` train, from ``S + embargo`` validate, others drop.
    Scalers (row index ``r``):

    * ``minmax``: min and max over rows ``0 .. S+L-2``, divisor ``range + 1e-7``;
    * ``window_zscore``: rows weighted by how many training windows hold them;
    * ``zscore``: mean and population std over rows ``0 .. S+L-1``.
    """
    d = series.withColumn("change", F.col("close") - F.col("open"))
    features = [*BAR_FEATURES, "change", "vol"]
    # The scaler reads all rows once to fit and once more to scale, so they are materialised.
    d = cut_lineage(lab.barrier_rows(d, keys, length=length, horizon=horizon, pt=pt, sl=sl, vol_source=volatility))
    if indicators:
        d = cut_lineage(all_indicator_columns(d, keys))
        features += [c for c in d.columns if c.startswith("ta_")]
    n_samples = F.greatest(F.col("n") - length - horizon, F.lit(0))
    s_cut = F.floor(F.lit(fraction) * n_samples)
    d = d.withColumn("_S", s_cut)
    r = F.col("idx")
    if scaler == "minmax":
        stats = scaling.fit_minmax(d, keys, features, where=r <= F.col("_S") + length - 2)
        d = scaling.scale_minmax(d, stats, keys, features)
    elif scaler == "window_zscore":
        w = F.least(r, F.col("_S") - 1) - F.greatest(F.lit(0), r - (length - 1)) + 1
        weight = F.when((r <= F.col("_S") + length - 2) & (F.col("_S") >= 1), w)
        stats = scaling.fit_weighted_zscore(d, keys, features, weight)
        d = scaling.scale_zscore(d, stats, keys, features)
    elif scaler == "zscore":
        stats = scaling.fit_zscore(d, keys, features, where=r <= F.col("_S") + length - 1)
        d = scaling.scale_zscore(d, stats, keys, features)
    else:
        raise ValueError(f"unknown scaler {scaler!r}")
    d = with_windows(d.drop("upper", "lower"), keys, features, length)
    split = (
        F.when(F.col("sample_idx") < F.col("_S"), "train")
        .when(F.col("sample_idx") >= F.col("_S") + embargo, "validate")
    )
    d = d.filter(F.col("is_sample")).withColumn("split", split).filter(F.col("split").isNotNull())
    return d.select(*keys, "sample_idx", "ts", "x", F.col("label").cast("int").alias("y"), "split")


def window_weight_stats(series: DataFrame, features: Sequence[str] = BAR_FEATURES, length: int = SEQ,
                        horizon: int = 30, fraction: float = 0.8, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean and std over all cells of the overlapping training windows.

    ``S = floor(fraction * (N - L - H))`` windows; row ``r`` counts
    ``min(r, S-1) - max(0, r-L+1) + 1`` times for ``r <= S+L-2``.  Series with
    no training window give no rows.
    """
    s_cut = F.floor(F.lit(fraction) * (F.col("n") - length - horizon))
    r = F.col("idx")
    w = F.least(r, s_cut - 1) - F.greatest(F.lit(0), r - (length - 1)) + 1
    weight = F.when((s_cut >= 1) & (r <= s_cut + length - 2), w)
    return scaling.fit_weighted_zscore(series, keys, features, weight)


def regression_dataset(series: DataFrame, fraction: float = 0.8, length: int = SEQ, fit_on: str = "train",
                       keys: Sequence[str] = SERIES) -> DataFrame:
    """Six-feature next-close windows; rows are split before scaling and windowing.

    The first ``floor(fraction * N)`` rows train, the rest validate; min-max
    bounds come from the training rows (or all rows with ``fit_on="all"``).
    Within each split, sample ``j`` holds rows ``j .. j+L-1`` and targets the
    scaled close of row ``j+L``; ``ts`` is the target row's time.
    """
    features = [*BAR_FEATURES, "change"]
    cut = F.floor(F.lit(fraction) * F.col("n"))
    d = series.withColumn("change", F.col("close") - F.col("open"))
    d = d.withColumn("split", F.when(F.col("idx") < cut, "train").otherwise("validate"))
    where = F.col("split") == "train" if fit_on == "train" else None
    stats = scaling.fit_minmax(d, keys, features, where=where)
    d = scaling.scale_minmax(d, stats, keys, features)
    d = d.withColumn("idx", F.when(F.col("split") == "train", F.col("idx")).otherwise(F.col("idx") - cut))
    d = d.withColumn("n", F.when(F.col("split") == "train", cut).otherwise(F.col("n") - cut).cast("long"))
    skeys = [*keys, "split"]

    def target(x, w):
        return x.withColumn("y", F.lead("close").over(w)).withColumn("_tts", F.lead("ts").over(w))

    d = with_windows(d, skeys, features, length, extra=target)
    d = d.filter((F.col("idx") >= length - 1) & (F.col("idx") <= F.col("n") - 2))
    return d.select(*keys, "split", (F.col("idx") - (length - 1)).alias("sample_idx"),
                    F.col("_tts").alias("ts"), "x", F.col("y").cast("float").alias("y"),
                    F.col("close").alias("_last_close"))


def close_dataset(series: DataFrame, length: int = SEQ, keys: Sequence[str] = SERIES) -> tuple[DataFrame, DataFrame]:
    """Close-only windows with next-close targets and the fitted bounds.

    Returns ``(samples, stats)``; a constant series scales to null.
    """
    stats = scaling.fit_minmax(series, keys, ["close"])
    d = scaling.scale_minmax(series, stats, keys, ["close"], zero_range="null")

    def target(x, w):
        return x.withColumn("y", F.lead("close").over(w)).withColumn("_tts", F.lead("ts").over(w))

    d = with_windows(d, keys, ["close"], length, extra=target)
    d = d.filter((F.col("idx") >= length - 1) & (F.col("idx") <= F.col("n") - 2))
    samples = d.select(*keys, (F.col("idx") - (length - 1)).alias("sample_idx"), F.col("_tts").alias("ts"), "x",
                       F.col("y").cast("float").alias("y"))
    return samples, stats


def indicator_dataset(series: DataFrame, length: int = 14, steps: int = 2, fraction: float = 0.8,
                      keys: Sequence[str] = SERIES) -> DataFrame:
    """Windows of close, EMA 10/50/200, simple RSI and the trend flag.

    Rows without RSI are dropped and the series renumbered; the target is the
    next remaining close and the last row goes.  Inputs and target have their
    own min-max bounds over all rows (divisor 1 for a flat column).  Sample
    ``i`` holds rows ``i .. i+L-1`` and targets row ``i+L``'s target, which
    is ``steps = 2`` closes after the window.
    """
    d = ind.trend_alignment(series, keys).withColumn("trend", F.col("aligned").cast("double"))
    d = ordinal(d.drop("idx", "n"), keys, ["ts"])

    def nxt(x, w):
        return x.withColumn("target", F.lead("close").over(w))

    d = halo(d, keys, nxt, ahead=1).filter(F.col("idx") < F.col("n") - 1)
    d = d.withColumn("n", F.col("n") - 1)
    feats = ["close", "ema10", "ema50", "ema200", "rsi", "trend"]
    stats = scaling.fit_minmax(d, keys, [*feats, "target"])
    d = scaling.scale_minmax(d, stats, keys, [*feats, "target"], zero_range="one")
    ahead = steps - 1

    def target(x, w):
        return x.withColumn("y", F.lead("target", ahead).over(w))

    def build(x, w):
        row = F.array(*[F.col(f) for f in feats])
        x = x.withColumn("x", F.collect_list(row).over(w.rowsBetween(-(length - 1), 0)))
        return target(x, w)

    d = halo(d, keys, build, back=length - 1, ahead=ahead).withColumn("x", F.col("x").cast(FLOATS))
    n_samples = F.col("n") - length - ahead + 1
    d = d.filter((F.col("idx") >= length - 1) & (F.col("idx") - (length - 1) < n_samples))
    sample = F.col("idx") - (length - 1)
    split = F.when(sample < F.floor(F.lit(fraction) * n_samples), "train").otherwise("test")
    return d.select(*keys, sample.alias("sample_idx"), "ts", "x", F.col("y").cast("float").alias("y"),
                    split.alias("split"))


def all_indicator_columns(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The whole indicator set as ``ta_*`` columns, non-finite and missing values as 0.

    Includes the parabolic stop-and-reverse levels and reversal flags.
    """
    sliding = [
        (ind.chaikin_money_flow, ["cmf"]), (ind.ease_of_movement, ["emv", "sma_emv"]), (ind.rolling_vwap, ["vwap"]),
        (ind.money_flow_index, ["mfi"]), (ind.bollinger, ["mavg", "hband", "lband", "width", "pband", "hind", "lind"]),
        (ind.keltner, ["mband", "hband", "lband", "width", "pband", "hind", "lind"]),
        (ind.donchian, ["lband", "hband", "mband", "width", "pband"]), (ind.ulcer_index, ["ui"]),
        (ind.sma_pair, ["sma_fast", "sma_slow"]), (ind.vortex, ["vip", "vin", "diff"]), (ind.detrended_price, ["dpo"]),
        (ind.know_sure_thing, ["kst", "sig", "diff"]),
        (ind.ichimoku, ["conv", "base", "span_a", "span_b", "span_a_shifted", "span_b_shifted"]),
        (ind.commodity_channel, ["cci"]), (ind.aroon, ["up", "down", "osc"]), (ind.ultimate_oscillator, ["uo"]),
        (ind.stochastic, ["k", "d"]), (ind.williams_r, ["wr"]), (ind.awesome_oscillator, ["ao"]),
        (ind.rate_of_change, ["roc"]),
    ]
    carried = [
        (ind.accumulation_distribution, ["adl"]), (ind.on_balance_volume, ["obv"]), (ind.force_index, ["fi"]),
        (ind.volume_price_trend, ["vpt"]), (ind.negative_volume_index, ["nvi"]), (ind.average_true_range, ["atr"]),
        (ind.macd, ["macd", "signal", "diff"]), (ind.ema_pair, ["ema_fast", "ema_slow"]), (ind.trix, ["trix"]),
        (ind.mass_index, ["mass"]), (ind.schaff_trend_cycle, ["stc"]), (ind.adx, ["pdi", "ndi", "adx"]),
        (ind.rsi_wilder, ["rsi"]), (ind.stochastic_rsi, ["srsi", "k", "d"]), (ind.true_strength, ["tsi"]),
        (ind.price_oscillator, ["ppo", "signal", "hist"]), (ind.volume_oscillator, ["pvo", "signal", "hist"]),
        (ind.kama, ["kama"]), (ind.return_features, ["dr", "dlr", "cr"]),
    ]
    key_idx = [*keys, "idx"]
    bars = series.select(*key_idx, "open", "high", "low", "close", "volume")

    def names(steps):
        return [f"ta_{fn.__name__}_{c}" for fn, cols in steps for c in cols]

    def add(d, fn, cols):
        kept = d.columns
        return fn(d, keys=keys).select(*kept, *[F.col(c).alias(f"ta_{fn.__name__}_{c}") for c in cols])

    def indicators_of(d, found):
        return d.select(*key_idx, *[finite_or_zero(F.col(c).cast("double")).alias(c) for c in found])

    groups = []
    # Sliding indicators look at most REACH bars back, so those of a group share one shuffle and sort.
    for start in range(0, len(sliding), 4):
        steps = sliding[start:start + 4]

        def slide(d, w):
            return reduce(lambda part, step: add(part, *step), steps, d)

        groups.append(cut_lineage(indicators_of(halo(bars, keys, slide, back=REACH), names(steps))))
    # The others carry values along the whole series.  Their shuffles are shared too, by all averages and by all totals.
    for totals in (False, True):
        steps = [s for s in carried if any(step.totals for step in s[0].chain().steps) == totals]
        found = carry(bars, keys, {f"ta_{fn.__name__}_": fn.chain() for fn, _ in steps})
        groups.append(cut_lineage(indicators_of(found, names(steps))))
    # The stop-and-reverse runs its own passes over row blocks.
    stops = [(parabolic_sar, ["psar_up", "psar_down", "psar_up_ind", "psar_down_ind"])]
    levels = parabolic_sar(series, keys=keys).withColumnsRenamed(dict(zip(stops[0][1], names(stops))))
    groups.append(indicators_of(levels, names(stops)))
    out = series
    for g in groups:
        out = out.join(g, key_idx, "left")
    return out.select(*series.columns, *names([*sliding, *carried, *stops]))

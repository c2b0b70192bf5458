"""Technical indicators over candle series.

Every function takes a series frame with ``idx`` (0-based position) and ``n``
(series length), keyed by ``keys`` (``symbol, timeframe`` by default), with
``open, high, low, close, volume`` columns, and returns it with new columns.

Sliding frames and ``lag`` run through :func:`halo`.  Exponential and Wilder averages and
running totals are chains of steps (:mod:`candlewick.operators.carried`), which can run together.
Warm-up rows are null unless a formula says otherwise.  Divisions use
``try_divide`` so that a zero denominator gives null under ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import SERIES
from candlewick.operators.carried import Average, Chain, Step, averaged, carried
from candlewick.operators.series import halo, span_alpha


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _full_mean(x: Column, w: Window, n: int) -> Column:
    """Mean of the ``n`` rows ending here, null unless all ``n`` are non-null."""
    f = _frame(w, n)
    return F.when(F.count(x).over(f) == n, F.avg(x).over(f))


def _previous(d: DataFrame, w: Window) -> DataFrame:
    if "prev_close" in d.columns:
        return d
    return d.withColumns({f"prev_{c}": F.lag(c).over(w) for c in ("close", "high", "low", "volume")})


def with_previous(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``prev_close``, ``prev_high``, ``prev_low`` and ``prev_volume``."""
    return df if "prev_close" in df.columns else halo(df, keys, _previous, back=1)


def _row(k: int) -> Column:
    return F.col("idx") == k


def _two_averages(prefix: str, x: Column, fast: int, slow: int) -> dict[str, Average]:
    """A fast and a slow exponential average of ``x`` from the first row on."""
    return {f"{prefix}fast": Average(x, span_alpha(fast), _row(0)), f"{prefix}slow": Average(x, span_alpha(slow), _row(0))}


def _true_range() -> Column:
    """``max(h, c') - min(l, c')``; ``h - l`` on the first row."""
    pc = F.col("prev_close")
    return F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc)


def ema(df: DataFrame, specs: dict[str, tuple[Column, float]], keys: Sequence[str] = SERIES,
        start: dict[str, Column] | None = None) -> DataFrame:
    """Exponential averages ``y = a*x + (1-a)*y'`` seeded with their first input.

    ``specs`` maps an output to ``(x, alpha)``.  An average starts on the row
    given in ``start`` (default: the first row of the series); null inputs keep
    the previous value and give a null output.
    """
    start = start or {}
    return averaged(df, keys, {out: Average(x, alpha, start.get(out, _row(0))) for out, (x, alpha) in specs.items()})


# ---------------------------------------------------------------- returns

def simple_return(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``ret = close / previous close - 1``; null on the first row and after a 0 close."""
    d = with_previous(df, keys)
    return d.withColumn("ret", F.try_divide(F.col("close"), F.col("prev_close")) - 1)


@carried
def return_features() -> Chain:
    """Simple, log and cumulative return of the close, in percent."""
    close, first = F.col("close"), F.when(_row(0), F.col("close"))
    ratio = F.try_divide(close, F.col("prev_close"))
    return Chain("_returns_", [Step(_previous, 1, totals={"_returns_first": ("last", first)})], {
        "dr": 100 * (ratio - 1),
        "dlr": 100 * F.when(ratio > 0, F.log(ratio)),
        "cr": 100 * (F.try_divide(close, F.col("_returns_first")) - 1)})


def rolling_volatility(df: DataFrame, n: int = 100, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sample standard deviation of returns and of bar change over ``n`` full rows, else 0."""

    def build(d, w):
        f = _frame(w, n)
        ret = F.try_divide(F.col("close"), F.lag("close").over(w)) - 1
        d = d.withColumn("_ret", ret).withColumn("change", F.col("close") - F.col("open"))
        vol = lambda x: F.when(F.count(x).over(f) == n, F.stddev_samp(x).over(f)).otherwise(0.0)
        return d.withColumn("vol_return", vol(F.col("_ret"))).withColumn(
            "vol_change", vol(F.col("change"))
        ).drop("_ret")

    return halo(df, keys, build, back=n)


# ---------------------------------------------------------------- averages

def sma_pair(df: DataFrame, fast: int = 12, slow: int = 26, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        return d.withColumn("sma_fast", F.when(F.col("idx") >= fast - 1, F.avg(F.col("close")).over(_frame(w, fast)))).withColumn(
            "sma_slow", F.when(F.col("idx") >= slow - 1, F.avg(F.col("close")).over(_frame(w, slow)))
        )

    return halo(df, keys, build, back=slow - 1)


def ema_close(df: DataFrame, spans: Sequence[int] = (10, 50, 200), keys: Sequence[str] = SERIES,
              prefix: str = "ema") -> DataFrame:
    """EMAs of the close for each span, seeded with the first close (no warm-up nulls)."""
    return ema(df, {f"{prefix}{s}": (F.col("close"), span_alpha(s)) for s in spans}, keys)


@carried
def ema_pair(fast: int = 12, slow: int = 26) -> Chain:
    """Fast and slow exponential averages of the close."""
    pair = _two_averages("_pair_", F.col("close"), fast, slow)
    return Chain("_pair_", [Step(averages=pair)], {"ema_fast": F.col("_pair_fast"), "ema_slow": F.col("_pair_slow")})


@carried
def macd(fast: int = 12, slow: int = 26, sign: int = 9) -> Chain:
    """MACD line, its signal EMA and their difference."""
    line, signal = F.col("_macd_fast") - F.col("_macd_slow"), F.col("_macd_signal")
    return Chain("_macd_", [
        Step(averages=_two_averages("_macd_", F.col("close"), fast, slow)),
        Step(averages={"_macd_signal": Average(line, span_alpha(sign), _row(0))}),
    ], {"macd": line, "signal": signal, "diff": line - signal})


def _percentage_oscillator(source: str, name: str, fast: int, slow: int, sign: int) -> Chain:
    """Percentage oscillator of two EMAs of ``source``, its signal EMA and histogram."""
    prefix = f"_{name}_"
    slower, signal = F.col(f"{prefix}slow"), F.col(f"{prefix}signal")
    line = 100 * F.try_divide(F.col(f"{prefix}fast") - slower, slower)
    return Chain(prefix, [
        Step(averages=_two_averages(prefix, F.col(source), fast, slow)),
        Step(averages={f"{prefix}signal": Average(line, span_alpha(sign))}),
    ], {name: line, "signal": signal, "hist": line - signal})


@carried
def price_oscillator(fast: int = 12, slow: int = 26, sign: int = 9) -> Chain:
    """Percentage oscillator of the close."""
    return _percentage_oscillator("close", "ppo", fast, slow, sign)


@carried
def volume_oscillator(fast: int = 12, slow: int = 26, sign: int = 9) -> Chain:
    """Percentage oscillator of the volume."""
    return _percentage_oscillator("volume", "pvo", fast, slow, sign)


@carried
def trix(span: int = 15) -> Chain:
    """Percent change of a triple EMA of the close."""
    a = span_alpha(span)

    def change(d, w):
        return d.withColumn("_trix_out", 100 * (F.try_divide(F.col("_trix_3"), F.lag("_trix_3").over(w)) - 1))

    return Chain("_trix_", [
        Step(averages={"_trix_1": Average(F.col("close"), a, _row(0))}),
        Step(averages={"_trix_2": Average(F.col("_trix_1"), a, _row(0))}),
        Step(averages={"_trix_3": Average(F.col("_trix_2"), a, _row(0))}),
        Step(change, 1),
    ], {"trix": F.col("_trix_out")})


@carried
def mass_index(span: int = 9, n: int = 25) -> Chain:
    """Sum over ``n`` rows of EMA(range) / EMA(EMA(range))."""
    a = span_alpha(span)

    def total(d, w):
        f = _frame(w, n)
        d = d.withColumn("_mass_ratio", F.try_divide(F.col("_mass_1"), F.col("_mass_2")))
        return d.withColumn("_mass_out", F.when(F.count("_mass_ratio").over(f) == n, F.sum("_mass_ratio").over(f)))

    return Chain("_mass_", [
        Step(averages={"_mass_1": Average(F.col("high") - F.col("low"), a, _row(0))}),
        Step(averages={"_mass_2": Average(F.col("_mass_1"), a, _row(0))}),
        Step(total, n - 1),
    ], {"mass": F.col("_mass_out")})


@carried
def kama(n: int = 10, fast: int = 2, slow: int = 30) -> Chain:
    """Kaufman adaptive moving average: an EMA whose factor follows the efficiency ratio."""
    fast_sc, slow_sc = 2.0 / (fast + 1), 2.0 / (slow + 1)

    def factor(d, w):
        move = F.abs(F.col("close") - F.lag("close", n).over(w))
        d = d.withColumn("_kama_step", F.abs(F.col("close") - F.lag("close").over(w)))
        noise = F.sum("_kama_step").over(_frame(w, n))
        er = F.coalesce(F.try_divide(move, noise), F.lit(0.0))
        return d.withColumn("_kama_sc", F.pow(er * (fast_sc - slow_sc) + slow_sc, 2)).drop("_kama_step")

    sc, later = F.col("_kama_sc"), F.col("idx") > n - 1
    g = F.when(_row(n - 1), F.col("close")).when(later, sc * F.col("close")).otherwise(F.lit(0.0))
    lg = F.when(later, F.log1p(-sc)).otherwise(F.lit(0.0))
    max_decay = -math.log1p(-fast_sc * fast_sc)
    return Chain("_kama_", [Step(factor, n, recurrences={"_kama_out": (g, lg, max_decay)})],
                 {"kama": F.when(F.col("idx") >= n - 1, F.col("_kama_out"))})


# ---------------------------------------------------------------- volatility

def bollinger(df: DataFrame, n: int = 20, k: float = 2.0, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        ok = F.col("idx") >= n - 1
        d = d.withColumn("mavg", F.when(ok, F.avg(F.col("close")).over(f))).withColumn(
            "_sd", F.when(ok, F.stddev_pop(F.col("close")).over(f))
        )
        return d

    d = halo(df, keys, build, back=n - 1)
    hb = F.col("mavg") + k * F.col("_sd")
    lb = F.col("mavg") - k * F.col("_sd")
    d = d.withColumn("hband", hb).withColumn("lband", lb)
    return _band_outputs(d).drop("_sd")


def _band_outputs(d: DataFrame) -> DataFrame:
    hb, lb = F.col("hband"), F.col("lband")
    mid = F.col("mavg") if "mavg" in d.columns else F.col("mband")
    return (
        d.withColumn("width", 100 * F.try_divide(hb - lb, mid))
        .withColumn("pband", F.try_divide(F.col("close") - lb, hb - lb))
        .withColumn("hind", F.when(hb.isNotNull(), (F.col("close") > hb).cast("int")))
        .withColumn("lind", F.when(lb.isNotNull(), (F.col("close") < lb).cast("int")))
    )


def keltner(df: DataFrame, n: int = 10, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        ok = F.col("idx") >= n - 1
        tp = (F.col("high") + F.col("low") + F.col("close")) / 3
        return (
            d.withColumn("mband", F.when(ok, F.avg(tp).over(f)))
            .withColumn("hband", F.when(ok, F.avg(tp + (F.col("high") - F.col("low"))).over(f)))
            .withColumn("lband", F.when(ok, F.avg(tp - (F.col("high") - F.col("low"))).over(f)))
        )

    return _band_outputs(halo(df, keys, build, back=n - 1))


def donchian(df: DataFrame, n: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        ok = F.col("idx") >= n - 1
        return d.withColumn("lband", F.when(ok, F.min(F.col("low")).over(f))).withColumn(
            "hband", F.when(ok, F.max(F.col("high")).over(f))
        )

    d = halo(df, keys, build, back=n - 1)
    hb, lb = F.col("hband"), F.col("lband")
    d = d.withColumn("mband", (hb + lb) / 2)
    return d.withColumn("width", 100 * F.try_divide(hb - lb, F.col("mband"))).withColumn(
        "pband", F.try_divide(F.col("close") - lb, hb - lb)
    )


@carried
def average_true_range(n: int = 10) -> Chain:
    """Wilder average of true range, seeded with the mean of the first ``n`` values."""

    def ranges(d, w):
        before = F.lag("close").over(w)
        d = d.withColumn("_atr_tr", F.greatest(F.col("high"), before) - F.least(F.col("low"), before))
        return d.withColumn("_atr_seed", F.avg("_atr_tr").over(_frame(w, n)))

    x = F.when(_row(n - 1), F.col("_atr_seed")).when(F.col("idx") > n - 1, F.col("_atr_tr"))
    return Chain("_atr_", [Step(ranges, n, averages={"_atr_out": Average(x, 1.0 / n, _row(n - 1))})],
                 {"atr": F.col("_atr_out")})


def ulcer_index(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        m = F.when(F.col("idx") >= n - 1, F.max(F.col("close")).over(f))
        d = d.withColumn("_dd", 100 * F.try_divide(F.col("close") - m, m))
        return d.withColumn("ui", F.when(F.col("idx") >= 2 * (n - 1), F.sqrt(F.avg(F.col("_dd") ** 2).over(f))))

    return halo(df, keys, build, back=2 * (n - 1)).drop("_dd")


# ---------------------------------------------------------------- trend

def vortex(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        pc, ph, pl = (F.lag(x).over(w) for x in ("close", "high", "low"))
        d = (
            d.withColumn("_vmp", F.abs(F.col("high") - pl))
            .withColumn("_vmm", F.abs(F.col("low") - ph))
            .withColumn("_tr", F.when(F.col("idx") >= 1, F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc)))
        )
        f = _frame(w, n)
        ok = F.col("idx") >= n
        trs = F.sum("_tr").over(f)
        return d.withColumn("vip", F.when(ok, F.try_divide(F.sum("_vmp").over(f), trs))).withColumn(
            "vin", F.when(ok, F.try_divide(F.sum("_vmm").over(f), trs))
        )

    d = halo(df, keys, build, back=n)
    return d.withColumn("diff", F.col("vip") - F.col("vin")).drop("_vmp", "_vmm", "_tr")


def detrended_price(df: DataFrame, n: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    shift = n // 2 + 1

    def build(d, w):
        return d.withColumn(
            "dpo", F.when(F.col("idx") >= n - 1, F.lag("close", shift).over(w) - F.avg(F.col("close")).over(_frame(w, n)))
        )

    return halo(df, keys, build, back=n - 1)


def know_sure_thing(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Weighted rates of change (10/15/20/30) smoothed over 10/10/10/15 rows, 9-row signal."""
    plan = [(10, 10, 1), (15, 10, 2), (20, 10, 3), (30, 15, 4)]

    def build(d, w):
        parts = []
        for k, m, weight in plan:
            name = f"_roc{k}"
            d = d.withColumn(name, 100 * (F.try_divide(F.col("close"), F.lag("close", k).over(w)) - 1))
            parts.append(F.lit(weight) * _full_mean(F.col(name), w, m))
        kst = parts[0]
        for p in parts[1:]:
            kst = kst + p
        d = d.withColumn("kst", kst)
        d = d.withColumn("sig", _full_mean(F.col("kst"), w, 9))
        return d.drop(*[f"_roc{k}" for k, _, _ in plan])

    d = halo(df, keys, build, back=30 + 14 + 8)
    return d.withColumn("diff", F.col("kst") - F.col("sig"))


def ichimoku(df: DataFrame, conv: int = 9, base: int = 26, lead: int = 52, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        def mid(n):
            f = _frame(w, n)
            return F.when(F.col("idx") >= n - 1, (F.max(F.col("high")).over(f) + F.min(F.col("low")).over(f)) / 2)

        d = d.withColumn("conv", mid(conv)).withColumn("base", mid(base)).withColumn("span_b", mid(lead))
        d = d.withColumn("span_a", (F.col("conv") + F.col("base")) / 2)
        return d.withColumn("span_a_shifted", F.lag("span_a", base).over(w)).withColumn(
            "span_b_shifted", F.lag("span_b", base).over(w)
        )

    return halo(df, keys, build, back=lead - 1 + base)


@carried
def schaff_trend_cycle(fast: int = 23, slow: int = 50, cycle: int = 10, smooth1: int = 3, smooth2: int = 3) -> Chain:
    """MACD line through a ``cycle``-row stochastic and EMA, twice."""

    def stoch(src, out):
        def build(d, w):
            f = _frame(w, cycle)
            full = F.count(src).over(f) == cycle
            lo, hi = F.min(src).over(f), F.max(src).over(f)
            return d.withColumn(out, F.when(full, 100 * F.try_divide(F.col(src) - lo, hi - lo)))

        return build

    def line(d, w):
        return stoch("_stc_line", "_stc_k1")(d.withColumn("_stc_line", F.col("_stc_fast") - F.col("_stc_slow")), w)

    return Chain("_stc_", [
        Step(averages=_two_averages("_stc_", F.col("close"), fast, slow)),
        Step(line, cycle - 1, averages={"_stc_d1": Average(F.col("_stc_k1"), span_alpha(smooth1))}),
        Step(stoch("_stc_d1", "_stc_k2"), cycle - 1,
             averages={"_stc_out": Average(F.col("_stc_k2"), span_alpha(smooth2))}),
    ], {"stc": F.col("_stc_out")})


@carried
def adx(n: int = 14) -> Chain:
    """Wilder directional indicators and the average directional index."""
    decay, moves = math.log(1.0 - 1.0 / n), ("_adx_pdm", "_adx_ndm", "_adx_tr")

    def movement(d, w):
        ph, pl, pc = (F.lag(x).over(w) for x in ("high", "low", "close"))
        up, dn = F.col("high") - ph, pl - F.col("low")
        d = (
            d.withColumn("_adx_pdm", F.when((up > dn) & (up > 0), up).when(F.col("idx") >= 1, F.lit(0.0)))
            .withColumn("_adx_ndm", F.when((dn > up) & (dn > 0), dn).when(F.col("idx") >= 1, F.lit(0.0)))
            .withColumn("_adx_tr", F.when(F.col("idx") >= 1, F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc)))
        )
        return d.withColumns({f"{c}_seed": F.sum(c).over(_frame(w, n)) for c in moves})

    def smoothed(c):
        g = F.when(_row(n), F.col(f"{c}_seed")).when(F.col("idx") > n, F.col(c)).otherwise(F.lit(0.0))
        return g, F.when(F.col("idx") > n, F.lit(decay)).otherwise(F.lit(0.0)), -decay

    def index(d, w):
        d = d.withColumns({f"_adx_{side}di": F.when(
            F.col("idx") >= n, 100 * F.try_divide(F.col(f"_adx_{side}dm_s"), F.col("_adx_tr_s"))) for side in "pn"})
        pdi, ndi = F.col("_adx_pdi"), F.col("_adx_ndi")
        dx = F.when(pdi + ndi == 0, F.lit(0.0)).otherwise(100 * F.try_divide(F.abs(pdi - ndi), pdi + ndi))
        d = d.withColumn("_adx_dx", dx).drop(*moves, *[f"{c}_seed" for c in moves], *[f"{c}_s" for c in moves])
        return d.withColumn("_adx_dx_seed", F.avg("_adx_dx").over(_frame(w, n)))

    start = 2 * n - 1
    x = F.when(_row(start), F.col("_adx_dx_seed")).when(F.col("idx") > start, F.col("_adx_dx"))
    return Chain("_adx_", [
        Step(movement, n, recurrences={f"{c}_s": smoothed(c) for c in moves}),
        Step(index, n - 1, averages={"_adx_out": Average(x, 1.0 / n, _row(start))}),
    ], {"pdi": F.col("_adx_pdi"), "ndi": F.col("_adx_ndi"), "adx": F.col("_adx_out")})


def commodity_channel(df: DataFrame, n: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        d = d.withColumn("_tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
        d = d.withColumn("_m", F.avg("_tp").over(f)).withColumn("_tps", F.collect_list("_tp").over(f))
        mad = F.aggregate("_tps", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))) / n
        cci = F.try_divide(F.col("_tp") - F.col("_m"), 0.015 * mad)
        uneven = F.array_max("_tps") > F.array_min("_tps")  # the mean of equal values may be rounded off them
        return d.withColumn("cci", F.when((F.col("idx") >= n - 1) & uneven, cci))

    return halo(df, keys, build, back=n - 1).drop("_tp", "_m", "_tps")


def aroon(df: DataFrame, n: int = 25, keys: Sequence[str] = SERIES) -> DataFrame:
    """Aroon up/down: 100 * position of the extreme in the last ``n+1`` rows / ``n``."""

    def build(d, w):
        f = _frame(w, n + 1)
        hs, ls = F.collect_list(F.col("high")).over(f), F.collect_list(F.col("low")).over(f)
        d = d.withColumn("_hs", hs).withColumn("_ls", ls)
        k_up = F.array_position("_hs", F.array_max("_hs")) - 1
        k_dn = F.array_position("_ls", F.array_min("_ls")) - 1
        ok = F.col("idx") >= n
        return d.withColumn("up", F.when(ok, 100.0 * k_up / n)).withColumn(
            "down", F.when(ok, 100.0 * k_dn / n)
        )

    d = halo(df, keys, build, back=n)
    return d.withColumn("osc", F.col("up") - F.col("down")).drop("_hs", "_ls")


# ---------------------------------------------------------------- momentum

def rsi_simple(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES, name: str = "rsi") -> DataFrame:
    """RSI from simple ``n``-row means of gains and losses (first change counts as 0)."""

    def build(d, w):
        diff = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
        d = d.withColumn("_gain", F.greatest(diff, F.lit(0.0))).withColumn("_loss", F.greatest(-diff, F.lit(0.0)))
        f = _frame(w, n)
        return d.withColumn("_G", F.avg("_gain").over(f)).withColumn("_D", F.avg("_loss").over(f))

    # The frame's oldest change needs the close one row before the frame.
    d = halo(df, keys, build, back=n)
    g, dd = F.col("_G"), F.col("_D")
    rsi = (
        F.when(F.col("idx") < n - 1, F.lit(None).cast("double"))
        .when((dd == 0) & (g > 0), F.lit(100.0))
        .when(dd == 0, F.lit(None).cast("double"))
        .otherwise(100 - 100 / (1 + g / dd))
    )
    return d.withColumn(name, rsi).drop("_gain", "_loss", "_G", "_D")


def _wilder_strength(prefix: str, n: int) -> tuple[Step, Column]:
    """Wilder (``a = 1/n``) averages of gains and losses starting on row 1, and the RSI of them."""
    diff = F.col("close") - F.col("prev_close")
    step = Step(_previous, 1, averages={
        f"{prefix}gain": Average(F.greatest(diff, F.lit(0.0)), 1.0 / n, _row(1)),
        f"{prefix}loss": Average(F.greatest(-diff, F.lit(0.0)), 1.0 / n, _row(1))})
    g, loss = F.col(f"{prefix}gain"), F.col(f"{prefix}loss")
    return step, F.when(F.col("idx") >= n, 100 * F.try_divide(g, g + loss))


@carried
def rsi_wilder(n: int = 14) -> Chain:
    """RSI with Wilder averages of gains and losses."""
    step, rsi = _wilder_strength("_rsi_", n)
    return Chain("_rsi_", [step], {"rsi": rsi})


@carried
def stochastic_rsi(n: int = 14, k: int = 3, dn: int = 3) -> Chain:
    """Place of the Wilder RSI within its own ``n``-row range, and two averages of that."""
    step, rsi = _wilder_strength("_srsi_", n)

    def place(d, w):
        f, r = _frame(w, n), F.col("_srsi_rsi")
        d = d.withColumn("_srsi_rsi", rsi)
        lo, hi = F.min(r).over(f), F.max(r).over(f)
        d = d.withColumn("_srsi_out", F.when(F.count(r).over(f) == n, F.try_divide(r - lo, hi - lo)))
        d = d.withColumn("_srsi_k", _full_mean(F.col("_srsi_out"), w, k))
        return d.withColumn("_srsi_d", _full_mean(F.col("_srsi_k"), w, dn))

    return Chain("_srsi_", [step, Step(place, (n - 1) + (k - 1) + (dn - 1))],
                 {"srsi": F.col("_srsi_out"), "k": F.col("_srsi_k"), "d": F.col("_srsi_d")})


@carried
def true_strength(slow: int = 25, fast: int = 13) -> Chain:
    """Double-smoothed close change over double-smoothed absolute change."""
    move = F.col("close") - F.col("prev_close")
    return Chain("_tsi_", [
        Step(_previous, 1, averages={"_tsi_1": Average(move, span_alpha(slow), _row(1)),
                                     "_tsi_abs1": Average(F.abs(move), span_alpha(slow), _row(1))}),
        Step(averages={"_tsi_2": Average(F.col("_tsi_1"), span_alpha(fast), _row(1)),
                       "_tsi_abs2": Average(F.col("_tsi_abs1"), span_alpha(fast), _row(1))}),
    ], {"tsi": 100 * F.try_divide(F.col("_tsi_2"), F.col("_tsi_abs2"))})


def ultimate_oscillator(df: DataFrame, s: int = 7, m: int = 14, l: int = 28, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        pc = F.lag("close").over(w)
        d = d.withColumn("_bp", F.when(F.col("idx") >= 1, F.col("close") - F.least(F.col("low"), pc))).withColumn(
            "_tr", F.when(F.col("idx") >= 1, F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc))
        )

        def avg(n):
            f = _frame(w, n)
            return F.try_divide(F.sum("_bp").over(f), F.sum("_tr").over(f))

        uo = 100 * (4 * avg(s) + 2 * avg(m) + avg(l)) / 7
        return d.withColumn("uo", F.when(F.col("idx") >= l, uo))

    return halo(df, keys, build, back=l).drop("_bp", "_tr")


def stochastic(df: DataFrame, n: int = 14, sig: int = 3, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        hh, ll = F.max(F.col("high")).over(f), F.min(F.col("low")).over(f)
        d = d.withColumn("k", F.when(F.col("idx") >= n - 1, 100 * F.try_divide(F.col("close") - ll, hh - ll)))
        return d.withColumn("d", _full_mean(F.col("k"), w, sig))

    return halo(df, keys, build, back=n - 1 + sig - 1)


def williams_r(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        hh, ll = F.max(F.col("high")).over(f), F.min(F.col("low")).over(f)
        return d.withColumn("wr", F.when(F.col("idx") >= n - 1, -100 * F.try_divide(hh - F.col("close"), hh - ll)))

    return halo(df, keys, build, back=n - 1)


def awesome_oscillator(df: DataFrame, fast: int = 5, slow: int = 34, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        mp = (F.col("high") + F.col("low")) / 2
        ao = F.avg(mp).over(_frame(w, fast)) - F.avg(mp).over(_frame(w, slow))
        return d.withColumn("ao", F.when(F.col("idx") >= slow - 1, ao))

    return halo(df, keys, build, back=slow - 1)


def rate_of_change(df: DataFrame, n: int = 12, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        return d.withColumn("roc", 100 * (F.try_divide(F.col("close"), F.lag("close", n).over(w)) - 1))

    return halo(df, keys, build, back=n)


# ---------------------------------------------------------------- volume

def _clv() -> Column:
    return F.when(F.col("high") == F.col("low"), F.lit(0.0)).otherwise(F.try_divide(2 * F.col("close") - F.col("high") - F.col("low"), F.col("high") - F.col("low")))


@carried
def accumulation_distribution() -> Chain:
    """Running total of the volume, weighted by where the close lies between low and high."""
    return Chain("_adl_", [Step(totals={"_adl_out": ("sum", _clv() * F.col("volume"))})], {"adl": F.col("_adl_out")})


@carried
def on_balance_volume() -> Chain:
    """Running total of the volume, negative on bars that close lower."""
    step = F.when(F.col("close") < F.col("prev_close"), -F.col("volume")).otherwise(F.col("volume"))
    return Chain("_obv_", [Step(_previous, 1, totals={"_obv_out": ("sum", step)})], {"obv": F.col("_obv_out")})


def chaikin_money_flow(df: DataFrame, n: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        cmf = F.try_divide(F.sum(_clv() * F.col("volume")).over(f), F.sum(F.col("volume")).over(f))
        return d.withColumn("cmf", F.when(F.col("idx") >= n - 1, cmf))

    return halo(df, keys, build, back=n - 1)


@carried
def force_index(n: int = 13) -> Chain:
    """Exponential average of close change times volume."""
    force = (F.col("close") - F.col("prev_close")) * F.col("volume")
    return Chain("_force_", [Step(_previous, 1, averages={"_force_out": Average(force, span_alpha(n), _row(1))})],
                 {"fi": F.col("_force_out")})


def ease_of_movement(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        ph, pl = F.lag("high").over(w), F.lag("low").over(w)
        emv = F.try_divide(1e8 * ((F.col("high") - ph) + (F.col("low") - pl)) * (F.col("high") - F.col("low")), 2 * F.col("volume"))
        d = d.withColumn("emv", emv)
        return d.withColumn("sma_emv", _full_mean(F.col("emv"), w, n))

    return halo(df, keys, build, back=n)


@carried
def volume_price_trend() -> Chain:
    """Running total of the volume times the close's return."""
    step = F.coalesce(F.col("volume") * (F.try_divide(F.col("close"), F.col("prev_close")) - 1), F.lit(0.0))
    return Chain("_vpt_", [Step(_previous, 1, totals={"_vpt_out": ("sum", step)})], {"vpt": F.col("_vpt_out")})


def rolling_vwap(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        f = _frame(w, n)
        tp = (F.col("high") + F.col("low") + F.col("close")) / 3
        vwap = F.try_divide(F.sum(tp * F.col("volume")).over(f), F.sum(F.col("volume")).over(f))
        return d.withColumn("vwap", F.when(F.col("idx") >= n - 1, vwap))

    return halo(df, keys, build, back=n - 1)


def money_flow_index(df: DataFrame, n: int = 14, keys: Sequence[str] = SERIES) -> DataFrame:
    def build(d, w):
        tp = (F.col("high") + F.col("low") + F.col("close")) / 3
        d = d.withColumn("_tp", tp)
        ptp = F.lag("_tp").over(w)
        flow = F.col("_tp") * F.col("volume")
        d = d.withColumn("_up", F.when(F.col("_tp") > ptp, flow).otherwise(0.0)).withColumn(
            "_dn", F.when(F.col("_tp") < ptp, flow).otherwise(0.0)
        )
        f = _frame(w, n)
        up, dn = F.sum("_up").over(f), F.sum("_dn").over(f)
        return d.withColumn("mfi", F.when(F.col("idx") >= n, 100 * F.try_divide(up, up + dn)))

    return halo(df, keys, build, back=n).drop("_tp", "_up", "_dn")


@carried
def negative_volume_index() -> Chain:
    """From 1000, compound the close's return on bars whose volume fell."""
    ratio = F.try_divide(F.col("close"), F.col("prev_close"))
    step = F.when(F.col("volume") < F.col("prev_volume"), ratio)
    return Chain("_nvi_", [Step(_previous, 1, totals={"_nvi_growth": ("prod", step)})],
                 {"nvi": 1000.0 * F.col("_nvi_growth")})


# ---------------------------------------------------------------- composites

def trend_alignment(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """EMA 10/50/200, simple RSI 14 and ``aligned``; rows without RSI are dropped.

    ``aligned`` is ``close > ema10 > ema50 > ema200`` and ``rsi > 50``, all strict.
    """
    d = ema_close(series, keys=keys)
    d = rsi_simple(d, keys=keys)
    d = d.filter(F.col("rsi").isNotNull())
    c = F.col("close")
    aligned = (c > F.col("ema10")) & (F.col("ema10") > F.col("ema50")) & (F.col("ema50") > F.col("ema200")) & (
        F.col("rsi") > 50
    )
    return d.withColumn("aligned", aligned)


def policy_features(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """EMA 10/50/200, MACD line and histogram, and simple RSI 14 per bar."""
    d = ema_close(series, keys=keys)
    d = macd(d, keys=keys)
    d = d.withColumn("macd_hist", F.col("diff"))
    return rsi_simple(d, keys=keys)

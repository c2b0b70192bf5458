import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators.bars import candle_series
from tests.conftest import candles_frame


def _series(spark, closes, opens=None, highs=None, lows=None, vols=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        h = highs[i] if highs else max(o, c)
        lo = lows[i] if lows else min(o, c)
        v = vols[i] if vols else 1.0
        rows.append(("AAA", "1h", i, c, o, h, lo, v))
    return candle_series(candles_frame(spark, rows))


def _col(df, name):
    return [r[name] for r in df.orderBy("idx").select(name).collect()]


def test_rolling_volatility_worked_example(spark):
    d = ind.rolling_volatility(_series(spark, [100, 110, 99, 99]), n=2)
    got = _col(d, "vol_return")
    assert got[0] == 0 and got[1] == 0
    assert got[2] == pytest.approx(0.141421, abs=1e-6)
    assert got[3] == pytest.approx(0.070711, abs=1e-6)


def test_ema_worked_example(spark):
    d = ind.ema(_series(spark, [10, 12, 11, 15]), {"e": (F.col("close"), 0.5)})
    assert _col(d, "e") == pytest.approx([10, 11, 11, 13])


def test_rsi_simple_worked_example(spark):
    d = ind.rsi_simple(_series(spark, [10, 11, 13, 12, 12, 12, 12]), n=3)
    got = _col(d, "rsi")
    assert got[:2] == [None, None]
    assert got[2] == pytest.approx(100)
    assert got[3] == pytest.approx(75)
    assert got[4] == pytest.approx(66.666667, abs=1e-6)
    assert got[5] == pytest.approx(0)
    assert got[6] is None


def test_bollinger_against_pandas(spark):
    rng = np.random.default_rng(7)
    closes = list(np.round(100 + np.cumsum(rng.normal(size=200)), 2))
    d = ind.bollinger(_series(spark, closes))
    got = d.orderBy("idx").select("mavg", "hband", "pband").toPandas()
    import pandas as pd

    c = pd.Series(closes)
    m = c.rolling(20).mean()
    sd = c.rolling(20).std(ddof=0)
    assert np.allclose(got.mavg.astype(float), m, equal_nan=True)
    assert np.allclose(got.hband.astype(float), m + 2 * sd, equal_nan=True)
    assert np.allclose(got.pband.astype(float), (c - (m - 2 * sd)) / (4 * sd), equal_nan=True)


def test_atr_and_kama_against_loops(spark):
    rng = np.random.default_rng(8)
    closes = list(np.round(100 + np.cumsum(rng.normal(size=150)), 2))
    highs = [c + 1 for c in closes]
    lows = [c - 1.5 for c in closes]
    s = _series(spark, closes, highs=highs, lows=lows)
    atr = _col(ind.average_true_range(s), "atr")
    kama = _col(ind.kama(s), "kama")
    tr = [highs[0] - lows[0]] + [max(highs[i], closes[i - 1]) - min(lows[i], closes[i - 1]) for i in range(1, 150)]
    exp = [None] * 9 + [sum(tr[:10]) / 10]
    for i in range(10, 150):
        exp.append((exp[-1] * 9 + tr[i]) / 10)
    assert atr[:9] == [None] * 9 and np.allclose(atr[9:], exp[9:], rtol=1e-12)
    k = [None] * 9 + [closes[9]]
    for i in range(10, 150):
        noise = sum(abs(closes[j] - closes[j - 1]) for j in range(i - 9, i + 1))
        er = abs(closes[i] - closes[i - 10]) / noise if noise else 0.0
        sc = (er * (2 / 3 - 2 / 31) + 2 / 31) ** 2
        k.append(k[-1] + sc * (closes[i] - k[-1]))
    assert kama[:9] == [None] * 9 and np.allclose(kama[9:], k[9:], rtol=1e-10)


def test_aroon_ties_take_oldest(spark):
    closes = [5.0] * 30
    d = ind.aroon(_series(spark, closes, highs=[5.0] * 30, lows=[5.0] * 30))
    got = _col(d, "up")
    assert got[24] is None and got[25] == 0.0 and got[29] == 0.0


def test_negative_volume_index(spark):
    d = ind.negative_volume_index(_series(spark, [10, 11, 12, 6], vols=[5, 4, 6, 2]))
    assert _col(d, "nvi") == pytest.approx([1000, 1100, 1100, 550])


def test_all_indicators_zero_non_finite(spark):
    from candlewick.operators.datasets import all_indicator_columns

    rng = np.random.default_rng(9)
    closes = list(np.round(100 + np.cumsum(rng.normal(size=80)), 2))
    d = all_indicator_columns(_series(spark, closes))
    cols = [c for c in d.columns if c.startswith("ta_")]
    assert len(cols) >= 80
    row = d.select(*[F.sum(F.when(F.col(c).isNull() | F.isnan(c), 1).otherwise(0)).alias(c) for c in cols]).first()
    assert all(v == 0 for v in row)
    assert not math.isnan(d.agg(F.sum("ta_average_true_range_atr")).first()[0])


def test_flat_bars_have_no_channel_index_and_a_zero_close_empties_the_volume_index(spark):
    flat = ind.commodity_channel(_series(spark, [0.1] * 25)).select("cci").distinct().collect()
    assert [r.cci for r in flat] == [None]
    d = ind.negative_volume_index(_series(spark, [10, 0, 5], vols=[5, 4, 6]))
    assert [r.nvi for r in d.orderBy("idx").collect()] == [1000.0, 0.0, 0.0]


def test_averages_of_many_indicators_share_their_passes(spark, monkeypatch):
    from candlewick.operators import carried

    rng = np.random.default_rng(11)
    s = _series(spark, list(np.round(100 + np.cumsum(rng.normal(size=150)), 2)), vols=list(rng.uniform(1, 9, 150)))
    together = {"macd": ind.macd, "trix": ind.trix, "adx": ind.adx, "ppo": ind.price_oscillator}
    passes, affine = [], carried.affine
    monkeypatch.setattr(carried, "affine", lambda *args: passes.append(args) or affine(*args))
    got = carried.carry(s, ["symbol", "timeframe"], {f"{name}_": fn.chain() for name, fn in together.items()})
    assert len(passes) == 3  # as many as the deepest of them has averages of averages
    got = got.orderBy("idx").toPandas()
    for name, fn in together.items():
        alone = fn(s).orderBy("idx").toPandas()
        for out in fn.chain().outs:
            np.testing.assert_allclose(got[f"{name}_{out}"].astype(float), alone[out].astype(float), rtol=1e-9, atol=1e-9)

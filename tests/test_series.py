import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators.bars import candle_series
from candlewick.operators.series import affine, ema_terms, halo, ordinal, running
from tests.conftest import candles_frame


def _walk(n, seed, symbols=("AAA", "BBB")):
    rng = np.random.default_rng(seed)
    rows = []
    for s in symbols:
        price = 100.0
        for i in range(n):
            price = max(1.0, price + rng.normal())
            rows.append((s, "1h", i * 7 + int(rng.integers(0, 3)), round(price, 2)))
    return rows


def test_ordinal_dedup_keeps_smallest_id(spark):
    rows = [("AAA", "1h", 0, 1.0), ("AAA", "1h", 0, 2.0), ("AAA", "1h", 5, 3.0), ("BBB", "1h", 5, 4.0)]
    s = candle_series(candles_frame(spark, rows)).orderBy("symbol", "idx").collect()
    assert [(r.symbol, r.idx, r.candle_id, r.n) for r in s] == [("AAA", 0, 1, 2), ("AAA", 1, 3, 2), ("BBB", 0, 4, 1)]


def test_ordinal_matches_row_number_across_buckets(spark):
    rows = _walk(300, 1)
    s = candle_series(candles_frame(spark, rows)).select("symbol", "ts", "idx").toPandas()
    s = s.sort_values(["symbol", "ts"])
    expect = s.groupby("symbol").cumcount()
    assert (s["idx"].values == expect.values).all()


def test_running_and_affine_match_sequential(spark):
    rows = _walk(400, 2)
    s = candle_series(candles_frame(spark, rows))
    gappy = F.when(F.col("idx") % 37 < 30, F.col("close"))
    d = running(s, ["symbol"], {"cs": ("sum", F.col("close")), "cm": ("max", F.col("close")),
                                "cp": ("prod", F.lit(1.0) + F.col("close") / 1e4),
                                "cn": ("min", F.col("close")), "cl": ("last", gappy)})
    a = 2 / 11
    d = affine(d, ["symbol"], {"e": ema_terms(F.col("close"), a, F.col("idx") == 0)})
    pdf = d.select("symbol", "idx", "close", "cs", "cm", "cp", "cn", "cl", "e").toPandas()
    pdf = pdf.sort_values(["symbol", "idx"])
    for _, g in pdf.groupby("symbol"):
        assert np.allclose(g.cn, g.close.cummin())
        last = g.close.where(g.idx % 37 < 30).ffill()
        assert np.allclose(g.cl, last)
        assert np.allclose(g.cs, g.close.cumsum(), rtol=1e-12)
        assert np.allclose(g.cm, g.close.cummax())
        assert np.allclose(g.cp, (1 + g.close / 1e4).cumprod(), rtol=1e-12)
        assert np.allclose(g.e, g.close.ewm(alpha=a, adjust=False).mean(), rtol=1e-12)


def test_halo_frames_match_plain_window(spark):
    rows = _walk(250, 3)
    s = candle_series(candles_frame(spark, rows))

    def build(d, w):
        return d.withColumn("m", F.avg("close").over(w.rowsBetween(-19, 0))).withColumn(
            "nx", F.lead("close", 3).over(w))

    pdf = halo(s, ["symbol"], build, back=19, ahead=3).toPandas().sort_values(["symbol", "idx"])
    for _, g in pdf.groupby("symbol"):
        assert np.allclose(g.m, g.close.rolling(20, min_periods=1).mean())
        assert np.allclose(g.nx.fillna(-1), g.close.shift(-3).fillna(-1))


def test_results_do_not_depend_on_block_size(spark):
    from candlewick.operators import indicators as ind

    rows = _walk(300, 4)
    frame = candles_frame(spark, rows)

    def run():
        d = ind.adx(candle_series(frame)).select("symbol", "idx", "adx", "pdi")
        return d.toPandas().sort_values(["symbol", "idx"]).reset_index(drop=True)

    small = run()
    spark.conf.set("candlewick.series.haloRows", "4096")
    spark.conf.set("candlewick.series.carryRows", "512")
    try:
        big = run()
    finally:
        spark.conf.set("candlewick.series.haloRows", "64")
        spark.conf.set("candlewick.series.carryRows", "32")
    pd.testing.assert_frame_equal(small, big, rtol=1e-10)


def test_ordinal_global_series(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "v long").withColumn(
        "ts", F.timestamp_add("HOUR", F.col("v") * 7, F.lit("2024-01-01").cast("timestamp_ntz")))
    got = ordinal(df, [], ["ts"]).select("v", "idx", "n").collect()
    assert all(r.v == r.idx and r.n == 50 for r in got)


@pytest.mark.parametrize("rows", [32, 512, 2048])
def test_averages_keep_their_ratio_through_a_long_flat_run(spark, rows):
    """300 moving bars, then 2,700 flat ones: gains and losses shrink together and must not vanish."""
    gains = [0.5 + (k % 7) / 10 if k < 300 and k % 2 else 0.0 for k in range(3000)]
    losses = [0.3 + (k % 5) / 10 if k < 300 and k % 2 == 0 else 0.0 for k in range(3000)]
    d = spark.createDataFrame([("A", k, g, l) for k, (g, l) in enumerate(zip(gains, losses))],
                              "symbol string, idx bigint, gain double, loss double")
    first = F.col("idx") == 0
    for alpha in (1 / 14, 0.5):
        got = affine(d, ["symbol"], {"g": ema_terms(F.col("gain"), alpha, first), "l": ema_terms(F.col("loss"), alpha, first)}, rows)
        got = {r.idx: (r.g, r.l) for r in got.select("idx", "g", "l").collect()}
        g, l = gains[0], losses[0]
        for k in range(1, 3000):
            g, l = alpha * gains[k] + (1 - alpha) * g, alpha * losses[k] + (1 - alpha) * l
            if l > 1e-290:
                assert got[k][0] == pytest.approx(g, rel=1e-9) and got[k][1] == pytest.approx(l, rel=1e-9)


def test_halo_inside_a_block_shares_its_shuffle(spark):
    from pyspark.sql import functions as F

    from candlewick.operators.series import halo

    rows = spark.range(300).selectExpr("'a' AS k", "id AS idx")

    def before(d, w):
        return d.withColumn("far", F.lag("idx", 5).over(w))

    found = halo(rows, ["k"], lambda d, w: halo(d, ["k"], before, back=5), back=10)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.idx: r.far for r in found.collect()} == {i: i - 5 if i >= 5 else None for i in range(300)}

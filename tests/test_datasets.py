import math
import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import datasets, scaling
from candlewick.operators.bars import candle_series, embargo_split
from tests.conftest import candles_frame


def _series(spark, closes):
    return candle_series(candles_frame(spark, [("AAA", "1h", i, float(c)) for i, c in enumerate(closes)]))


def test_window_weights_worked_example(spark):
    s = _series(spark, [1, 2, 3, 10])
    r = F.col("idx")
    s_cut, length = 2, 3
    w = F.least(r, F.lit(s_cut - 1)) - F.greatest(F.lit(0), r - (length - 1)) + 1
    st = scaling.fit_weighted_zscore(s, ["symbol"], ["close"], F.when(r <= s_cut + length - 2, w)).first()
    assert st.weight == 6 and st.mean == pytest.approx(3.5) and st.std == pytest.approx(2.986079, abs=1e-6)


def test_minmax_fit_and_apply(spark):
    s = _series(spark, [10, 20, 30, 40])
    stats = scaling.fit_minmax(s, ["symbol"], ["close"], where=F.col("idx") < 3)
    got = [r.close for r in scaling.scale_minmax(s, stats, ["symbol"], ["close"], eps=0).orderBy("idx").collect()]
    assert got == pytest.approx([0, 0.5, 1.0, 1.5])


def test_embargo_split(spark):
    s = embargo_split(_series(spark, range(100)), embargo=5)
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 80, "embargo": 5, "validate": 15}


def test_regression_windows_stay_inside_split(spark):
    s = _series(spark, np.arange(200) + 100.0)
    d = datasets.regression_dataset(s)
    counts = {r.split: r["count"] for r in d.groupBy("split").count().collect()}
    assert counts == {"train": 100, "validate": 0} or counts == {"train": 100}
    first = d.filter("split = 'train' and sample_idx = 0").first()
    assert len(first.x) == 60 and len(first.x[0]) == 6


def test_close_dataset_windows(spark):
    s = _series(spark, [1, 2, 3, 4, 5] * 20)
    samples, stats = datasets.close_dataset(s)
    assert samples.count() == 40
    row = samples.filter("sample_idx = 0").first()
    assert [v[0] for v in row.x][:5] == pytest.approx([0, 0.25, 0.5, 0.75, 1.0])
    assert row.y == pytest.approx(0.0)


def test_exported_windows_stay_small_and_in_order(spark, tmp_path):
    from candlewick.sources import files

    numbers = "transform(sequence(id, id + 59), r -> transform(sequence(0, 6), f -> float(pmod(xxhash64(r, f), 100000) / 1e5)))"
    samples = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS sample_idx", f"{numbers} AS x",
        "IF(id % 2 = 0, 'train', 'validate') AS split")
    before = spark.conf.get(files.OPEN_FILES_KEY)
    files.export_samples(samples, str(tmp_path / "samples"))
    assert spark.conf.get(files.OPEN_FILES_KEY) == before
    got = spark.read.parquet(str(tmp_path / "samples"))
    assert sorted(got.collect()) == sorted(samples.collect())
    size = sum(p.stat().st_size for p in (tmp_path / "samples").rglob("*.parquet"))
    assert size < 4000 * 60 * 7 * 4 / 7  # a window repeats most of the one before

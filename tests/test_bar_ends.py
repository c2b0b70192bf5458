import pytest

from candlewick.operators import bars
from tests.conftest import candles_frame


@pytest.mark.parametrize("n", [1, 3, 50, 2000])
def test_ends_of_a_series_are_those_of_the_whole_one(spark, n):
    rows = [("AAA", "1h", 7 * k % 40, float(k)) for k in range(60)]  # a third of the bar times repeat
    candles = candles_frame(spark, [*rows, ("BBB", "1h", 1, 5.0)])
    whole = bars.candle_series(candles)
    for pick, newest in ((bars.first_bars, False), (bars.latest_bars, True)):
        got = pick(bars.candle_series(bars.series_ends(candles, n, newest)), n)
        assert sorted(got.collect()) == sorted(pick(whole, n).collect())


def test_each_task_leaves_rows_out_before_they_are_shuffled(spark):
    candles = candles_frame(spark, [("AAA", "1h", k, 1.0) for k in range(5)])
    plan = bars.series_ends(candles, 60, newest=True)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("Exchange"):] and "WindowGroupLimit" in plan[plan.index("Exchange"):]

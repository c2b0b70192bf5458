"""Settlement of trades against a unit-by-unit account; all trades are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from candlewick.operators import series, settlement

LOG = "log_id bigint, trade_id string, symbol string, ts timestamp_ntz, action string, price double, size double, regime string"


def _by_unit(rows, step):
    """Open units wait in a queue; each new one settles against the oldest of the other side."""
    out = defaultdict(lambda: [0, 0, 0.0, 0])
    waiting = defaultdict(deque)
    for _, _, symbol, _, action, price, size, regime in sorted(rows, key=lambda r: (r[3], r[0])):
        out[symbol, regime][0] += 1
        sign, queue = (1 if action == "buy" else -1), waiting[symbol]
        for _ in range(round(size / step)):
            if queue and queue[0][0] != sign:
                _, paid, opened = queue.popleft()
                own = out[symbol, opened]
                own[1] += 1
                own[2] += step * sign * (paid - price)
                own[3] += sign
            else:
                queue.append((sign, price, regime))
                out[symbol, regime][3] += sign
    return {k: (n, settled * step, profit, left * step) for k, (n, settled, profit, left) in out.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_settlement_equals_an_account_unit_by_unit(spark, monkeypatch, seed):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = [(k, f"t{k}", "HOT" if rng.random() < 0.8 else "B", start + dt.timedelta(hours=rng.randrange(90)),
             rng.choice(["buy", "sell"]), float(rng.randint(1, 9)), rng.randint(1, 12) * 0.1, rng.choice(["up", "down", None]))
            for k in range(300)]
    monkeypatch.setattr(settlement, "RANKED_TRADES", 7)
    keys = {series.HALO_ROWS_KEY: 11, series.CARRY_ROWS_KEY: 5, series.CARRY_FANOUT_KEY: 3}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        got = {(r.symbol, r.regime): r[2:] for r in settlement.settle_trades(spark.createDataFrame(rows, LOG)).collect()}
    finally:
        for key in keys:
            spark.conf.unset(key)
    want = _by_unit(rows, 0.1)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-7), key


def test_only_whole_trades_count_and_repeats_count_once(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "a", "X", at, " BUY ", 2.0, 0.3, "up"), (2, "a", "X", at, "sell", 9.0, 5.0, "up"),
            (3, None, "X", at, "Sell", 5.0, 0.1, None), (4, None, "X", at, "sell", 4.0, 0.1, "up"),
            (5, "b", "X", at, "hold", 4.0, 0.1, "up"), (6, "c", "X", at, "buy", None, 0.1, "up"),
            (7, "d", "X", at, "buy", 0.0, 0.1, "up"), (8, "e", "Y", at, "sell", 1.0, 0.5, "up")]
    got = sorted(settlement.settle_trades(spark.createDataFrame(rows, LOG)).collect(), key=str)
    assert [tuple(r) for r in got] == [("X", "up", 2, 0.2, pytest.approx(0.5), 0.1), ("X", None, 1, 0.0, 0.0, 0.0),
                                       ("Y", "up", 1, 0.0, 0.0, -0.5)]
    assert settlement.settle_trades(spark.createDataFrame([], LOG)).isEmpty()

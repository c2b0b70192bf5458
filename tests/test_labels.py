import duckdb
import numpy as np
import pytest
from candlewick.operators.bars import candle_series
from candlewick.plans import tick_jobs


def _brute_audit(path):
    t = duckdb.sql(f"select distinct on (tick_id) tick_id, symbol, ts, price from '{path}' order by tick_id").df()
    out = {}
    for sym, g in t.sort_values(["symbol", "ts", "tick_id"]).groupby("symbol"):
        p = g.price.ffill()
        first = g.price.dropna()
        p = p.fillna(first.iloc[0] if len(first) else 0.0).to_numpy()
        n = len(p)
        ret = np.full(n, np.nan)
        for r in range(1, n):
            if p[r - 1] != 0:
                ret[r] = p[r] / p[r - 1] - 1
        counts = [0, 0, 0]
        for i in range(max(0, n - 90)):
            t0 = i + 59
            w = ret[t0 - 99:t0 + 1] if t0 >= 99 else np.array([np.nan])
            vol = np.std(w, ddof=1) if len(w) == 100 and not np.isnan(w).any() else 0.0
            v = 0.0001 if vol == 0 else vol
            up, lo = p[t0] * (1 + 2 * v), p[t0] * (1 - 2 * v)
            fut = p[t0 + 1:t0 + 31]
            hu = next((k for k, x in enumerate(fut) if x >= up), None)
            hl = next((k for k, x in enumerate(fut) if x <= lo), None)
            lab = 1 if hu is not None and (hl is None or hu < hl) else 2 if hl is not None else 0
            counts[lab] += 1
        out[sym] = (max(0, n - 90), *counts)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_barrier_label_audit_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}" if scale != "odd" else data_dir.rstrip("/") + "/odd"
    got = {r.symbol: (r.samples, r.timeout, r.profit, r.stop_loss)
           for r in tick_jobs.barrier_label_audit(spark, root).collect()}
    assert got == _brute_audit(f"{root}/trade_ticks.parquet")

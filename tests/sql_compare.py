"""Run a SQL statement in DuckDB over a folder of Parquet tables and compare it with a job's DataFrame."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    w = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, g.loc[i, key].tolist(), a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (
                    c, i, g.loc[i, key].tolist(), a, b)
            else:
                assert a == b, (c, i, g.loc[i, key].tolist(), a, b)

import duckdb

from candlewick.plans import quality_jobs


def test_trade_log_report_against_sql(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/odd"
    got = {(r.rule, r.column): r.violations for r in quality_jobs.trade_log_constraint_report(spark, root).collect()}
    p = f"{root}/trade_log.parquet"
    one = lambda q: duckdb.sql(q).fetchall()[0][0]
    assert got[("unique", "trade_id")] == one(
        f"select coalesce(sum(c), 0) from (select count(*) c from '{p}' where trade_id is not null "
        "group by trade_id having count(*) > 1)")
    assert got[("max_length", "regime")] == one(f"select count(*) from '{p}' where length(regime) > 20")
    assert got[("not_null", "price")] == one(f"select count(*) from '{p}' where price is null")
    assert len(got) == 11


def test_candle_report_has_every_rule(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/odd"
    got = {(r.rule, r.column): r.violations for r in quality_jobs.candle_constraint_report(spark, root).collect()}
    p = f"{root}/candles.parquet"
    dup = duckdb.sql(f"select coalesce(sum(c),0) from (select count(*) c from '{p}' "
                     "group by symbol, timeframe, ts having count(*) > 1)").fetchall()[0][0]
    assert got[("unique", "symbol,timeframe,ts")] == dup
    assert len(got) == 11

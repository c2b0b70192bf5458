import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (SparkSession.builder.master("local[4]").appName("candlewick-tests")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    # Small blocks so every series spans several blocks and the carries are exercised.
    s.conf.set("candlewick.series.haloRows", "64")
    s.conf.set("candlewick.series.carryRows", "32")
    s.conf.set("candlewick.series.carryFanout", "3")
    yield s
    s.stop()


def candles_frame(spark, rows):
    """Candles for tests: (symbol, timeframe, ts_minutes, close[, open, high, low, volume])."""
    import datetime as dt

    out = []
    for k, r in enumerate(rows):
        sym, tf, minute, close = r[:4]
        o = r[4] if len(r) > 4 else close
        h = r[5] if len(r) > 5 else max(o, close)
        lo = r[6] if len(r) > 6 else min(o, close)
        v = r[7] if len(r) > 7 else 1.0
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
        out.append((k + 1, sym, ts, tf, float(o), float(h), float(lo), float(close), float(v)))
    return spark.createDataFrame(out, "candle_id bigint, symbol string, ts timestamp_ntz, timeframe string, "
                                      "open_price double, high_price double, low_price double, "
                                      "close_price double, volume double")

import math

import pytest
from candlewick.sources.files import append_csv_folder, ensure_tables


def test_append_csv_folder_matches_columns_by_name(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.csv").write_text("date,close,volume\n2024-01-01,10.5,3\n2024-01-02,11.0,4\n")
    (src / "b.csv").write_text("volume,date,close\n5,2024-01-03,12.25\n")
    (src / "c.csv").write_text("date,close\n2024-01-04,13.0\n")
    table = str(tmp_path / "table")
    append_csv_folder(spark, str(src / "*.csv"), table)
    rows = sorted(spark.read.parquet(table).collect(), key=lambda r: r["date"].isoformat())
    assert [(r["close"], r["volume"]) for r in rows] == [(10.5, 3), (11.0, 4), (12.25, 5), (13.0, None)]
    append_csv_folder(spark, str(src / "*.csv"), table)
    assert spark.read.parquet(table).count() == 8


def test_ensure_tables_is_idempotent(spark, tmp_path):
    paths = ensure_tables(spark, str(tmp_path))
    assert spark.read.parquet(paths["candles"]).count() == 0
    spark.createDataFrame([(1, "T-1", "AAA-USD", None, "BUY", 1.0, 1.0, 0.5, None)],
                          spark.read.parquet(paths["trade_log"]).schema).write.mode("append").parquet(paths["trade_log"])
    again = ensure_tables(spark, str(tmp_path))
    assert again == paths
    assert spark.read.parquet(paths["trade_log"]).count() == 1
    assert math.isclose(spark.read.parquet(paths["trade_log"]).first()["confidence_score"], 0.5)

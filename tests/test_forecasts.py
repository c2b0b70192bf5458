import pytest
from pyspark.sql import functions as F

from candlewick.plans import model_jobs
from candlewick.sources.tables import read_table


def test_daily_forecast_reports_symbols_with_too_little_history(spark, data_dir, tmp_path):
    root = f"{data_dir.rstrip('/')}/sf0.01"
    model = read_table(spark, root, "forecast_models").filter("timeframe = '1d'").orderBy("model_id").limit(1)
    target = model.first()["target"]
    bars = read_table(spark, root, "candle_history").filter((F.col("timeframe") == "1d") & (F.col("symbol") == target))
    model.write.parquet(str(tmp_path / "forecast_models.parquet"))
    bars.orderBy(F.desc("ts")).limit(20).write.parquet(str(tmp_path / "candle_history.parquet"))
    with pytest.warns(UserWarning, match="too little history: 1, listed in") as said:
        assert model_jobs.daily_forecast(spark, str(tmp_path)).count() == 0
    message = next(str(w.message) for w in said if "too little history" in str(w.message))
    skipped = spark.read.parquet(message.split(" listed in ")[1])
    assert [r.symbol for r in skipped.collect()] == [target]

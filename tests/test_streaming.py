import shutil
from datetime import timedelta

from pyspark.sql import functions as F

from candlewick.plans import tick_jobs
from candlewick.sources.tables import read_table
from candlewick.streaming import ticks as S


def test_stream_signals_equal_batch_twin_across_restart(spark, data_dir, tmp_path):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    ticks = read_table(spark, root, "trade_ticks")
    # Land the feed as two ordered files so the second run resumes from state.
    ordered = ticks.withColumn("_part", F.when(F.col("received_at") < F.lit("2024-07-01").cast("timestamp_ntz"), 0)
                               .otherwise(1))
    src = tmp_path / "feed"
    for part in (0, 1):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(str(src / f"p{part}"))
    feed = tmp_path / "landing"
    feed.mkdir()
    out, ck = str(tmp_path / "signals"), str(tmp_path / "ck")
    for part in (0, 1):
        for f in (src / f"p{part}").glob("*.parquet"):
            shutil.copy(f, feed / f"p{part}-{f.name}")
        stream = S.read_tick_stream(spark, str(feed))
        S.write_signals(S.tick_signals(stream), out, ck).awaitTermination()
    got = S.read_signals(spark, out).select("symbol", "window_no", "action")
    want = tick_jobs.arrival_signals(ticks).select("symbol", "window_no", "action")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_signals_do_not_depend_on_how_files_are_read(spark, data_dir, tmp_path):
    ticks = read_table(spark, f"{data_dir.rstrip('/')}/sf0.001", "trade_ticks")
    want = tick_jobs.arrival_signals(ticks).select("symbol", "window_no", "action")
    # Arrival times of the three files interleave; the last one, with recent ticks only, lands after a stop.
    feed, out, ck = (str(tmp_path / name) for name in ("feed", "signals", "ck"))
    wait = timedelta(days=90)
    recent = F.col("received_at") >= ticks.agg(F.max("received_at")).first()[0] - wait
    part = F.when(recent & (F.col("tick_id") % 3 == 2), 2).otherwise(F.col("tick_id") % 2)
    parts = [ticks.filter(part == k).coalesce(1) for k in range(3)]
    for rows in parts[:2]:
        rows.write.mode("append").parquet(feed)
    stream = S.tick_signals(S.read_tick_stream(spark, feed, max_files_per_trigger=1))
    S.write_signals(stream, out, ck, lateness=wait).awaitTermination()
    early = S.read_signals(spark, out).count()
    parts[2].write.mode("append").parquet(feed)
    S.write_signals(stream, out, ck).awaitTermination()
    got = S.read_signals(spark, out).select("symbol", "window_no", "action")
    assert 0 < early < got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_keeps_every_selected_row(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    got = S.tick_stream_landing(spark, root, ["ORX-USD"])
    want = read_table(spark, root, "trade_ticks").filter(F.col("symbol") == "ORX-USD")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_repeated_batch_replaces_its_own_signals(spark, data_dir, tmp_path):
    ticks = read_table(spark, f"{data_dir.rstrip('/')}/sf0.001", "trade_ticks")
    feed, out, ck = (str(tmp_path / name) for name in ("feed", "signals", "ck"))
    half = F.col("received_at") < F.lit("2024-07-01").cast("timestamp_ntz")
    for rows in (ticks.filter(half), ticks.filter(~half)):
        rows.coalesce(1).write.mode("append").parquet(feed)
        S.write_signals(S.tick_signals(S.read_tick_stream(spark, feed)), out, ck).awaitTermination()
    want = S.read_signals(spark, out).collect()
    # As after a stop between the batch's output and its entry in the engine's log.
    commit = tmp_path / "ck" / "closing" / "commits" / "1"
    commit.unlink()
    commit.with_name(".1.crc").unlink()
    S.write_signals(S.tick_signals(S.read_tick_stream(spark, feed)), out, ck).awaitTermination()
    assert commit.exists()
    assert sorted(S.read_signals(spark, out).collect()) == sorted(want) and want


def test_an_empty_feed_gives_no_signals(spark, tmp_path):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([], S.TICK_SCHEMA).write.parquet(feed)
    S.write_signals(S.tick_signals(S.read_tick_stream(spark, feed)), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert S.read_signals(spark, str(tmp_path / "out")).isEmpty()

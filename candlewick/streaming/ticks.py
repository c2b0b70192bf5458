"""Live trade feed: landing and the ten-tick BUY/SELL signal.

The feed is a file stream of trade ticks with a declared schema.  Both jobs
write through checkpointed sinks, so a stopped query resumes where it
left off without losing or repeating rows.

Files need not come in order of arrival, so the signal first lands the ticks
it counts and closes a block of ten only when no earlier arrival can follow.
All tasks together number the arrivals of each symbol in a batch of landed ticks.  A
batch leaves, per symbol, the number of its next window and the ticks of blocks
still open, and the next batch continues from these.  All that a batch writes lies in folders
named after its number, so one that is repeated after a stop replaces its own output.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import TICK_SERIES
from candlewick.operators.series import ordinal
from candlewick.operators.ticks import BLOCK, CONFIDENCE, signal_message, ten_tick_signals
from candlewick.session import checkpoint_dir, cut_lineage
from candlewick.sources.files import table_exists

TICK_SCHEMA = ("tick_id bigint, symbol string, ts timestamp_ntz, received_at timestamp_ntz, price double, "
               "size double, side string")
COUNTED_SCHEMA = "symbol string, received_at timestamp_ntz, tick_id bigint, price double"
#: Rows that a batch leaves: signals have an action, open ticks a price, and a symbol's next window number neither.
STATE_SCHEMA = f"{COUNTED_SCHEMA}, window_no bigint, action string"
#: How far behind the newest arrival a tick may land while a stream goes on.
LATENESS = timedelta(hours=1)
PAUSE = "10 seconds"
SIGNAL_SCHEMA = "symbol string, window_no bigint, action string, confidence double, message string"


def read_tick_stream(spark: SparkSession, source: str, symbols: Sequence[str] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded tick stream from files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(TICK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ticks = reader.parquet(source)
    if symbols is not None:
        ticks = ticks.filter(F.col("symbol").isin(list(symbols)))
    return ticks


def land_ticks(ticks: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Append the stream to a Parquet table through a checkpointed sink."""
    w = ticks.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=PAUSE)
    return w.start(table_path)


def tick_signals(ticks: DataFrame) -> DataFrame:
    """The ticks that count for the ten-tick signal: every delivery with a price.

    ``write_signals`` puts them into blocks and writes the signals.
    """
    return ticks.filter(F.col("price").isNotNull()).select("symbol", "received_at", "tick_id", "price")


def close_blocks(before: DataFrame, landed: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """The rows that a batch leaves, from those of the batch before and the ticks landed since.

    With a ``lateness``, blocks stay open until their last tick is further than that behind the newest.
    """
    ticks = landed.unionByName(before.filter("price is not null").select(landed.columns))
    series = cut_lineage(ordinal(ticks, TICK_SERIES, ["received_at", "tick_id", "price"], "received_at", bucket="minute"))
    newest = series.agg(F.max("received_at")).first()[0]
    final = F.lit(True) if lateness is None or newest is None else F.col("received_at") < F.lit(newest - lateness)
    # The ticks that nothing can precede any more are the first of their symbol.
    closed = series.groupBy("symbol").agg(F.floor(F.count_if(final) / BLOCK).alias("closed"))
    first = before.filter("price is null and action is null").select("symbol", F.col("window_no").alias("first"))
    symbols = closed.join(first, "symbol", "full").select(
        "symbol", F.coalesce("first", F.lit(0)).alias("first"),
        (F.coalesce("first", F.lit(0)) + F.coalesce("closed", F.lit(0))).alias("next"))
    numbered = series.join(symbols, "symbol").withColumn("idx", F.col("idx") + F.col("first") * BLOCK)
    done = F.col("idx") < F.col("next") * BLOCK
    signals = ten_tick_signals(numbered.filter(done).withColumnRenamed("received_at", "ts"))
    return (numbered.filter(~done).select(landed.columns)
            .unionByName(signals.select("symbol", "window_no", "action"), allowMissingColumns=True)
            .unionByName(symbols.select("symbol", F.col("next").alias("window_no")), allowMissingColumns=True))


def signals_of(state: DataFrame) -> DataFrame:
    """The messages among the rows that a batch leaves."""
    conf = F.lit(CONFIDENCE)
    return state.filter("action is not null").select(
        "symbol", "window_no", "action", conf.alias("confidence"),
        signal_message(F.col("symbol"), F.col("action"), conf).alias("message"))


def write_signals(ticks: DataFrame, path: str, checkpoint_path: str, available_now: bool = True,
                  lateness: timedelta | None = None):
    """Write ``symbol, window_no, action, confidence, message`` of every complete block below ``path``, by batch.

    If ``available_now``, reads the files that are there and returns the query that closes blocks.  Without a
    ``lateness`` no earlier arrival may land afterwards, and all complete blocks are written.  With one, a
    block waits until ticks that arrived more than ``lateness`` after it have landed.
    If not ``available_now``, both queries go on until stopped, with a ``lateness`` of an hour by default.
    """
    spark = ticks.sparkSession
    trigger = {"availableNow": True} if available_now else {"processingTime": PAUSE}
    wait = lateness if available_now or lateness else LATENESS

    def close(landed: DataFrame, batch: int) -> None:
        session = landed.sparkSession
        # Batches are numbered from 0 and follow each other, so the one before has left its rows.
        before = (session.read.schema(STATE_SCHEMA).parquet(f"{checkpoint_path}/state/{batch - 1}") if batch
                  else session.createDataFrame([], STATE_SCHEMA))
        close_blocks(before, landed, wait).write.mode("overwrite").parquet(f"{checkpoint_path}/state/{batch}")
        state = session.read.schema(STATE_SCHEMA).parquet(f"{checkpoint_path}/state/{batch}")
        signals_of(state).write.mode("overwrite").parquet(f"{path}/batch={batch}")

    landing = (ticks.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_path}/landing")
               .trigger(**trigger).start(f"{checkpoint_path}/ticks"))
    if available_now:
        landing.awaitTermination()
    landed = spark.readStream.schema(COUNTED_SCHEMA).parquet(f"{checkpoint_path}/ticks")
    return landed.writeStream.option("checkpointLocation", f"{checkpoint_path}/closing").trigger(**trigger).foreachBatch(close).start()


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """The messages that :func:`write_signals` has written below ``path``."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], SIGNAL_SCHEMA)
    return spark.read.schema(SIGNAL_SCHEMA).parquet(path).drop("batch")


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tick_stream_landing(spark: SparkSession, tables_dir: str, symbols: Sequence[str] = ("ORX-USD", "VLT-USD")):
    """Land the trade feed for chosen symbols; returns the landed table.

    Runs the stream until the available files are consumed, in a fresh folder
    under the shared checkpoint location.
    """
    run = _run_folder(spark, "tick_landing")
    ticks = read_tick_stream(spark, f"{tables_dir.rstrip('/')}/trade_ticks*.parquet", symbols)
    land_ticks(ticks, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(TICK_SCHEMA).parquet(f"{run}/table")


def tick_stream_signals(spark: SparkSession, tables_dir: str):
    """Run the ten-tick signal stream over the feed; returns the written signals."""
    run = _run_folder(spark, "tick_signals")
    ticks = read_tick_stream(spark, f"{tables_dir.rstrip('/')}/trade_ticks*.parquet")
    write_signals(tick_signals(ticks), f"{run}/signals", f"{run}/checkpoint").awaitTermination()
    return read_signals(spark, f"{run}/signals")

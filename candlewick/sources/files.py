"""File sources and sinks: raw CSV dumps, headed price files, tables, scalers
and sample shards."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources import landing


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_raw_csv(spark: SparkSession, glob: str, width: int | None = None) -> DataFrame:
    """Headerless CSV files as strings ``column_1..column_n``, tolerating bad rows.

    Short rows are null-padded to ``n``.  Without ``width``, ``n`` is the
    widest line over all files (one aggregate over the text), because schema
    inference would take one file's width and drop the other columns.
    """
    if width is None:
        text = spark.read.text(glob)
        unquoted = F.regexp_replace("value", r'"[^"]*"', "")  # commas inside quotes part nothing
        width = text.select(F.max(F.size(F.split(unquoted, ","))).alias("w")).first()["w"]
        if width is None:
            raise FileNotFoundError(f"no rows under {glob}")
    schema = T.StructType([T.StructField(f"column_{i + 1}", T.StringType()) for i in range(width)])
    return spark.read.schema(schema).option("mode", "PERMISSIVE").csv(glob)


def dump_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of minute dumps as ``line_id, file_name, line_no, line``; missing files are skipped with a warning."""
    found = [path for path in paths if table_exists(spark, path)]
    if not found:
        raise FileNotFoundError(f"none of the {len(paths)} dump files exists")
    if len(found) < len(paths):
        warnings.warn(f"skipped missing dump files: {sorted(set(paths) - set(found))}", stacklevel=2)
    return _numbered_lines(spark.read.text(found))


def _numbered_lines(text: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, line`` of text files.

    ``line_no`` puts a file's lines in order: the byte at which the block read by a task starts,
    then the line's place in that task.
    """
    row = F.monotonically_increasing_id()
    return text.select(
        row.alias("line_id"), F.col("_metadata.file_name").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), row.alias("row")).alias("line_no"),
        F.col("value").alias("line"))


def read_dump_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Minute dumps in either dialect, chosen per line, as :func:`landing.parse_dump_lines` gives them."""
    return landing.parse_dump_lines(dump_lines(spark, paths))


def rebuild_dump_timeline(spark: SparkSession, folder: str, periods: Sequence[str], table: str) -> DataFrame:
    """Rebuild the minute timeline from the dumps in ``folder`` and report what each expected file gave.

    For every symbol in the folder and each of ``periods``, a file ``SYMBOL_1min_PERIOD`` ending in ``.txt`` or ``.csv``
    is expected; other files aren't read.  The first line of a minute counts, by file name and place, and
    gives a bar if it is complete.  The bars are written to ``table`` as Parquet, sorted by symbol and time,
    with the file that each comes from.

    Returns ``symbol, period, found, lines, bars, first_ts, last_ts``, one row per symbol and period; a missing file
    has no lines and is named in a warning.  Raises ``FileNotFoundError`` if there is none of them.
    """
    # Spark lists the files on the driver for any scan; empty ones, which no scan shows, are there too.
    names = [(unquote(path.rsplit("/", 1)[-1]),) for path in spark.read.text(folder).inputFiles()]
    listed = spark.createDataFrame(names, "file_name string")
    symbol = landing.symbol_from_file(F.col("file_name")).alias("symbol")
    period = F.regexp_extract("file_name", r"^[^_]*_1min_(.*)\.(?:txt|csv)$", 1).alias("period")
    listed = listed.select("file_name", symbol, period)
    expected = listed.select("symbol").distinct().select("symbol", F.explode(F.array(*map(F.lit, periods))).alias("period"))
    found = listed.filter(F.col("period").isin(*periods)).groupBy("symbol", "period").agg(F.count("*").alias("files"))
    if found.isEmpty():
        raise FileNotFoundError(f"no dump of the periods {', '.join(periods)} in {folder}")

    expected_names = f"*_1min_{{{','.join(periods)}}}.{{txt,csv}}"
    lines = _numbered_lines(spark.read.option("pathGlobFilter", expected_names).text(folder)).filter(period.isin(*periods))
    landing.first_complete_bars(lines).orderBy("symbol", "ts").write.mode("overwrite").parquet(table)
    bars = spark.read.parquet(table).groupBy("symbol", period).agg(
        F.count("*").alias("bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    read = lines.groupBy(symbol, period).agg(F.count("*").alias("lines"))
    key = ["symbol", "period"]
    report = expected.join(found, key, "left").join(read, key, "left").join(bars, key, "left").select(
        *key, F.col("files").isNotNull().alias("found"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "bars")),
        "first_ts", "last_ts")
    missing = expected.join(found, key, "left_anti").agg(F.count("*"), F.min(F.concat_ws("_1min_", *key))).first()
    if missing[0]:
        warnings.warn(f"missing dump files: {missing[0]}, the first {missing[1]}", stacklevel=2)
    return report


def read_positional_csv(spark: SparkSession, glob: str, usecols: Sequence[int] = (0, 2, 3, 4, 5, 6),
                        names: Sequence[str] = ("date", "open", "high", "low", "close", "volume")) -> DataFrame:
    """Pick columns by position and name them; unreadable files are skipped."""
    width = max(usecols) + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.schema(schema).option("mode", "PERMISSIVE").option("ignoreCorruptFiles", True).csv(glob)
    return raw.select(*[F.col(f"_c{i}").alias(n) for i, n in zip(usecols, names)])


SYMBOL_BARS = {"date": "timestamp_ntz", "symbol": "string", "open": "double", "high": "double", "low": "double",
               "close": "double", "volume": "double"}


def load_symbol_files(spark: SparkSession, directory: str, table: str, suffix: str = "_1min.csv") -> DataFrame:
    """Replace the bars in ``table`` with every row of the headed files in ``directory`` that end in ``suffix``.

    The symbol is the file name up to the first ``_``; columns are matched by name.  Each load
    is a partition of its own, of which :func:`newest_load` reads the last, so a load that fails
    leaves the earlier one in place.  Returns ``symbol, loaded``: the rows of each symbol.
    """
    parts = []
    for paths in _paths_by_header(spark, directory, f"*{suffix}"):
        rows = spark.read.option("header", True).csv(paths).withColumn("symbol", landing.symbol_from_file(F.col("_metadata.file_name")))
        parts.append(rows.select(*(F.col(c).cast(kind).alias(c) for c, kind in SYMBOL_BARS.items())))
    number = 1 + (_newest_number(spark, table) or 0 if table_exists(spark, table) else 0)
    reduce(DataFrame.unionByName, parts).withColumn("load", F.lit(number)).write.mode("append").partitionBy("load").parquet(table)
    return newest_load(spark, table).groupBy("symbol").agg(F.count("*").alias("loaded"))


def _newest_number(spark: SparkSession, table: str) -> int | None:
    return spark.read.parquet(table).agg(F.max("load")).first()[0]


def newest_load(spark: SparkSession, table: str) -> DataFrame:
    """The bars that the last :func:`load_symbol_files` put into ``table``."""
    return spark.read.parquet(table).filter(F.col("load") == _newest_number(spark, table)).select(*SYMBOL_BARS)


def read_table_at(spark: SparkSession, location: str, fmt: str = "parquet",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Scan Parquet or a headed CSV, pruned to ``columns``."""
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    df = reader.format(fmt).load(location)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, location: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Write Snappy Parquet or headed CSV."""
    w = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True)
    w.format(fmt).save(location)


#: Spark's setting for how many partition folders a task may write at once, without a sort.
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SCALER_SCHEMA = "symbol string, timeframe string, feature string, n bigint, min double, max double"


def save_scaler(stats: DataFrame, path: str) -> None:
    """Persist fitted scaling statistics as JSON lines."""
    stats.write.mode("overwrite").json(path)


def load_scaler(spark: SparkSession, path: str, schema: str = SCALER_SCHEMA) -> DataFrame:
    """Read statistics written by :func:`save_scaler` with their declared schema."""
    return spark.read.schema(schema).json(path)


def export_samples(samples: DataFrame, path: str) -> None:
    """Write float windows and targets as Parquet shards partitioned by ``split``.

    Neighbouring windows share all rows but one.  Compression finds that in plain values that keep their order, so
    they are written without a dictionary, and a task has a file open per split instead of sorting by split.
    """
    out = samples.withColumn("x", F.col("x").cast("array<array<float>>"))
    partition = ["split"] if "split" in samples.columns else []
    conf = samples.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    conf.set(OPEN_FILES_KEY, str(max(int(before), 8)))
    try:
        write_table(out, path, partition_by=partition, options={"parquet.enable.dictionary": "false"})
    finally:
        conf.set(OPEN_FILES_KEY, before)


def file_headers(spark: SparkSession, glob: str, names: str = "*") -> DataFrame:
    """The first line of every file under ``glob`` with a name like ``names``: ``file_path, header`` (one row per file)."""
    text = spark.read.option("pathGlobFilter", names).text(glob).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_order"),
        "value",
    )
    first_block = text.filter(F.col("_start") == 0)
    return first_block.groupBy("file_path").agg(F.min_by("value", "_order").alias("header"))


def _paths_by_header(spark: SparkSession, glob: str, names: str = "*") -> list[list[str]]:
    """The files under ``glob``, those with the same header line together."""
    groups: dict[str, list[str]] = {}
    for row in file_headers(spark, glob, names).collect():
        groups.setdefault(row["header"], []).append(row["file_path"])
    if not groups:
        raise FileNotFoundError(f"no files under {glob}")
    return [sorted(paths) for _, paths in sorted(groups.items())]


def append_csv_folder(spark: SparkSession, glob: str, table: str) -> DataFrame:
    """Append every headed CSV under ``glob`` to the Parquet table at ``table``.

    Files are grouped by their header line and each group is read with its
    own header and inferred types, so columns are matched by name even when
    files order or choose them differently; a column a file lacks is null.
    A rerun appends the same rows again, as a plain append does.  Returns the
    appended rows.
    """
    parts = [spark.read.option("header", True).option("inferSchema", True).csv(paths)
             for paths in _paths_by_header(spark, glob)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    rows.write.mode("append").parquet(table)
    return rows


CANDLE_TABLE_SCHEMA = ("candle_id bigint, symbol string, ts timestamp_ntz, timeframe string, open_price double, "
                       "high_price double, low_price double, close_price double, volume double")
TICK_TABLE_SCHEMA = ("tick_id bigint, symbol string, ts timestamp_ntz, received_at timestamp_ntz, price double, "
                     "size double, side string")
TRADE_TABLE_SCHEMA = ("log_id bigint, trade_id string, symbol string, ts timestamp_ntz, action string, "
                      "price double, size double, confidence_score double, regime string")


def ensure_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """Create the empty ``candles``, ``trade_ticks`` and ``trade_log`` Parquet tables under ``location``
    if they are absent; existing tables are left as they are.  Returns each table's path.

    Column rules (not-null, length, uniqueness) are checked by the constraint
    reports rather than enforced on write.
    """
    paths = {}
    for name, schema in (("candles", CANDLE_TABLE_SCHEMA), ("trade_ticks", TICK_TABLE_SCHEMA),
                         ("trade_log", TRADE_TABLE_SCHEMA)):
        path = f"{location.rstrip('/')}/{name}.parquet"
        if not table_exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
        paths[name] = path
    return paths

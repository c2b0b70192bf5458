"""Shared steps of the text operators.

Every operator reads only the columns it names, so extra columns, whatever they
are called, never clash with the columns it returns.  A null text counts as an
empty one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import checkpoint_dir

#: Bytes of text that a Python worker unfolds at a time; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of every row, null texts as empty ones."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, own in enumerate(sizes):
            if held and held + own > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += own
        if start < batch.num_rows:
            yield batch.slice(start)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one ``TOKENIZER_DIR`` names.

    Vocabulary files have a fixed size of a few megabytes, so their content travels
    with the job and executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``: one row per ``key``, with the number of its rows in ``size``.

    A key with over a thousandth of all rows would burden the task that it is shuffled to.
    There are fewer than a thousand such keys, so they go to all tasks instead and their
    rows stay where they are.  All others are shuffled, in small tables too, so that the
    plan doesn't change as they grow.  Both tables are read twice.
    """
    least = (groups.agg(F.sum(size)).first()[0] or 0) / 1000
    hot = groups.filter(F.col(size) > least)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(groups.filter(F.col(size) <= least).hint("merge"), key))


def located() -> list[Column]:
    """Columns ``file, row``: where each row of a table read from files stands in them."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def keep_located(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs``, a table read from files, whose ``file, row`` are in ``kept``; columns as they are."""
    at = [c.alias(f"_{name}") for c, name in zip(located(), ("file", "row"))]
    same = (F.col("_file") == kept["file"]) & (F.col("_row") == kept["row"])
    return docs.select("*", *at).join(kept.select("file", "row"), same, "left_semi").select(*docs.columns)


#: Makes A-Z lower case and every ASCII character that is neither letter nor digit a space; UTF-8 bytes beyond ASCII stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_FOLD).split()


def blocks(items: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[pa.Table]:
    """``id, text`` of ``items`` in parts of about ``limit`` bytes, small enough to travel with a job.

    Usually that is one part.  Rows with the same id come together, repeated rows once,
    and rows without a text are left out.
    """
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = -(-size // limit)
    for k in range(parts):
        yield rows.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == k).orderBy("id", "text").toArrow()

"""Exact deduplication with a stateful stream.

The stream keeps one entry per text digest in a disk-backed state store, without
expiry: the stable identifier and location of the row that stays, and how many
rows share the digest.  An entry is a few dozen bytes whatever the text's length,
and rows that arrive later continue from the same state.  Where a digest has
occurred more than once, the texts themselves are compared byte by byte; texts
that differ in spite of equal digests are told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus import join_groups, keep_located, located, run_folder, stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LANDED = "digest string, kept struct<doc_id: bigint, file: string, row: bigint>"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def land_digests(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Append digest, identifier and location of every row of ``docs``, a table read from files, to ``folder``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs.select(digest(text).cast("string").alias("digest"), F.struct(F.col(id_col).cast("bigint").alias("doc_id"), *located()).alias("kept")).write.mode("append").parquet(folder)


def update_state(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Take what has landed in ``folder`` since the last call into the state under ``checkpoint``."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Else every partition's store reserves megabytes on disk however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    groups = (session.readStream.schema(LANDED).parquet(folder)
              .groupBy("digest").agg(F.max("kept").alias("kept"), F.count("*").alias("group_size")))
    (groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``digest, kept, group_size`` of every digest seen so far."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", "value.*").toDF("digest", "kept", "group_size")


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, file, row`` for every row of ``docs``, a table read from files.

    Of rows with equal texts the one with the largest id stays; where that id is
    repeated, the one that stands last in the table's files.  Null texts count as
    empty, and a null id gives way to any other.
    """
    spark = docs.sparkSession
    run = run_folder(spark, "exact_dedup")
    land_digests(docs, f"{run}/digests", digest, id_col, text_col)
    update_state(spark, f"{run}/digests", f"{run}/state")
    landed, groups = spark.read.schema(LANDED).parquet(f"{run}/digests"), stored(read_state(spark, f"{run}/state"), "digest_groups")

    # Texts with many copies are found without a shuffle and merged before the next, so they don't pile up in one task.
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(digest(text).cast("string").alias("digest"), text.alias("text"), F.struct(F.col(id_col).cast("bigint").alias("doc_id"), *located()).alias("own"))
    hits = join_groups(texts, groups.filter("group_size > 1").select("digest", F.col("group_size").alias("copies")), "digest", "copies")
    differing = hits.groupBy("digest", "text").agg(F.max("own").alias("kept"), F.count("*").alias("group_size"))
    collided = differing.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest")
    collided.write.parquet(f"{run}/collided")
    collided = spark.read.schema("digest string").parquet(f"{run}/collided")

    owned = landed.withColumnRenamed("kept", "own")
    result = join_groups(owned, groups, "digest", "group_size")
    if not collided.isEmpty():
        apart = texts.join(collided, "digest", "left_semi")
        classes = apart.groupBy("digest", "text").agg(F.max("own").alias("kept"), F.count("*").alias("group_size"))
        result = result.join(collided, "digest", "left_anti").unionByName(
            apart.join(classes, ["digest", "text"]).drop("text"))
    return result.select("own.doc_id", F.col("kept.doc_id").alias("keep_id"), "group_size",
                         F.col("own").eqNullSafe(F.col("kept")).alias("kept"), "digest", "own.file", "own.row")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, a table read from files, that stay; columns as they are."""
    return keep_located(docs, deduplicate(docs).filter("kept"))

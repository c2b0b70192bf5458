"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``, where
``docs`` is a table read from files with the columns of ``documents``, and all but the
last return such a table.  ``run`` writes every stage's result and reads it again, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import exact_dedup, personal_data, quality_rules, sequence_packing, simhash
from candlewick.llm.corpus import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.passing(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_dedup.distinct_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.first_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks."""
    clean = personal_data.redact(docs, personal_data.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact deduplication", keep_distinct),
    ("near-copy removal", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces with their tokens."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs

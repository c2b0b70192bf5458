"""Ready-to-run text jobs, each ``job(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import byte_bpe, decontamination, exact_dedup, language_id, personal_data, quality_rules
from candlewick.llm import ranked_search, repeated_passages, sequence_packing, simhash, url_filter, word_runs
from candlewick.llm.corpus import read_table

#: Host, path and verdict of the sites and language sections that a crawl keeps or leaves out.
URL_RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)


def encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; token counts and digests of both."""
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per placed piece."""
    return sequence_packing.pack_documents(read_table(spark, tables_dir, "documents"), digests=True)


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.deduplicate(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def held_out(doc_id):
    """True for the quarter of the documents, by a checksum of their id, that no language model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn languages from three quarters of the labelled documents and identify that of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.learn(docs.filter(~held_out(F.col("doc_id"))))
    return language_id.identify(docs, *model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near copies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.label(docs, F.col("doc_id")).select(
        "doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), F.col("first").alias("component_id"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of 50 and more words that stand in several documents."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.find_spans(docs, personal_data.learn(docs))
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}")
              for kind in personal_data.KINDS if kind != "secret"]
    return found.withColumn("base", base).select(
        "doc_id", *counts, F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256"),
        personal_data.joined(F.col("spans")).alias("spans"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and which items these are."""
    found = decontamination.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs in every document, the longest one, and digests of all runs and of the text without their repeats."""
    found = word_runs.find_runs(docs)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as before, -r.period as shortest, r)))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("most", longest["r"]).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

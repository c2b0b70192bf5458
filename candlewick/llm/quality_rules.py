"""Rule-based quality filter.

``THRESHOLDS`` lists ratios of a text with the range in which each must lie.
The table is compiled into column expressions, so a text is measured and judged
where it is scanned, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SPACES = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for", "with", "this", "was", "are", "on", "it", "be", "by", "as",
    "der", "die", "das", "und", "nicht", "mit", "den", "von", "zu", "ist", "ein", "eine", "für", "sich", "auf",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur", "est",
    "el", "los", "las", "y", "por", "con", "para", "se", "del", "una", "su", "al", "lo", "como", "más",
)

#: Ratio, least and greatest value that a kept text may have.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text: words and their characters, symbols, stop words, lines, repeated lines and words.

    Words are parted by ASCII white space; lines without a word don't count.  A word is
    repeated if it lies in a run of eight words that occurs twice or more in the text.
    A null text has no words and all its counts are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"), F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.when(F.size("words") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    counted = split.select(
        "doc_id", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("windows"))
    # Only texts with a repeated run, few as a rule, have their runs sorted to find the words in them.
    sorted_runs = F.when(F.size("windows") > F.size(F.array_distinct("windows")), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("run"), i.alias("at")))))
    twice = F.filter("runs", lambda x, i: (x["run"] == F.get("runs", i - 1)["run"]) | (x["run"] == F.get("runs", i + 1)["run"]))
    covered = F.array_distinct(F.flatten(F.transform(
        "runs", lambda x: F.sequence(x["at"], x["at"] + (WINDOW - 1)))))
    return (counted.select("*", sorted_runs.alias("runs")).drop("windows")
            .withColumn("runs", twice)
            .withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("bigint")).drop("runs"))


def ratios() -> dict[str, Column]:
    """The ratios that thresholds may name, over the columns of ``measure``; null where there is nothing to divide by."""
    per = lambda part, whole: F.col(part) / F.nullif(F.col(whole), F.lit(0))
    return {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
    }


def outside(thresholds: Sequence[tuple[str, float | None, float | None]] = THRESHOLDS) -> Column:
    """True if any ratio lies outside its range; a null ratio breaks no rule."""
    by_name, broken = ratios(), [F.lit(False)]
    for name, least, most in thresholds:
        broken += [by_name[name] < least] if least is not None else []
        broken += [by_name[name] > most] if most is not None else []
    return reduce(or_, (F.coalesce(rule, F.lit(False)) for rule in broken))


def judge(docs: DataFrame, thresholds: Sequence[tuple[str, float | None, float | None]] = THRESHOLDS,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of ``measure`` with ``base_failed`` and ``kept``.

    Texts under 20 words, or with over 30 percent of their words repeated, fail
    whatever the thresholds say; so does a null or empty text.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # The row number is never negative; being tied to the row, it keeps a later filter on ``kept`` from being
    # pushed below the measuring steps, which would then be worked out again wherever the filter names a count.
    evaluated_here = F.monotonically_increasing_id() >= 0
    return measure(docs, id_col, text_col).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & ~outside(thresholds) & evaluated_here)


def passing(docs: DataFrame, thresholds: Sequence[tuple[str, float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps; columns as they are."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return judge(row, thresholds, id_col="row").filter("kept").select("doc_id.*")

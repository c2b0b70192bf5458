"""Filtering URLs by a list of hosts and paths.

The list may be long, so most URLs are cleared without it: every entry sets a few
bits in one 64-bit block of a Bloom filter, and a URL's candidate entries (its host
and parent domains with the listed lengths of its path) are looked up there first.
Only possible hits are joined with the list itself, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits per listed entry and bits that each entry sets.
BITS_PER_ENTRY, BITS_SET = 24, 6


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry, F.lit("block")), F.lit(blocks))


def _bits(entry: Column) -> Column:
    """A word with the entry's bits set, each chosen by six bits of one hash."""
    chosen = F.xxhash64(entry, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for k in range(BITS_SET):
        position = F.shiftright(chosen, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), position))
    return mask


def judge_urls(urls: DataFrame, listed: DataFrame, default: str = "allow", keep: Sequence[str] = ("page_id",),
               url_col: str = "url") -> DataFrame:
    """The columns ``keep`` with ``host, path, rule, verdict`` for every row of ``urls``.

    ``listed`` holds ``host, path, verdict``.  An entry fits its host and all subdomains
    where the URL's path starts with the entry's; the longest fitting entry decides, of
    equally long ones that with the longer host.  An entry listed twice blocks if either
    does.  URLs that no entry fits get ``default``; a null URL, or one without ``://``, has
    an empty host and path.
    """
    entry = F.concat_ws(" ", "host", "path")  # a space parts them unambiguously: hosts that hold one are never listed
    rules = listed.filter("host != '' and instr(host, ' ') = 0").groupBy(entry.alias("entry")).agg(
        F.max("verdict").alias("verdict"), F.first("host").alias("rule_host"), F.first("path").alias("rule_path"))
    size = rules.agg(F.count("*").alias("n"), F.array_sort(F.collect_set(F.length("rule_path"))).alias("lengths")).first()
    blocks = max(1, size["n"] * BITS_PER_ENTRY // 64)
    bloom = rules.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("filter"))

    pages = urls.select(*keep, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in size["lengths"]))
    candidates = (pages.select("host", "path").distinct()
                  .select("host", "path", F.explode(domains).alias("domain"), starts.alias("starts"))
                  .select("host", "path", "domain", F.explode("starts").alias("start")).filter("start is not null")
                  .select("host", "path", F.concat_ws(" ", "domain", "start").alias("entry")))
    possible = candidates.withColumn("block", _block(F.col("entry"), blocks)).join(bloom, "block").filter(
        F.col("filter").bitwiseAND(_bits(F.col("entry"))) == _bits(F.col("entry")))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"))
    decided = possible.join(rules, "entry").groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("hit"))
    return pages.join(decided, ["host", "path"], "left").select(
        *keep, "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce(F.col("hit.verdict"), F.lit(default)).alias("verdict"))

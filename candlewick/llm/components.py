"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import stored


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: those above the node, or those below it."""
    ends = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if not small:
        ends = ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = ends.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    linked = ends.join(least, "node")
    if small:
        new = linked.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        new = linked.filter("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return new.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the component's smallest node.

    Star contraction: neighbours are linked to the smallest of them in turn above and below
    each node, until every component is a star.  The number of rounds grows with the
    logarithm of the longest chain, and each round only joins and groups edges.
    """
    edges, before = edges.filter("a != b"), None
    while True:
        edges = stored(_star(_star(edges, small=False), small=True), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

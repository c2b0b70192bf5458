"""Ranked lexical search: the best documents for each of a set of queries, found exactly with two trees.

Queries ("items") and documents are both arranged in trees.  A node holds, term by term, the
greatest weight among its items or the greatest impact among its documents, so the product
of two nodes bounds the score of every pair below them.  A pair of nodes is left as soon as
its bound is under the lowest score that its items still need, their weakest k-th best so far.

One pass counts the items' terms in every document.  A second searches each partition for
itself.  Before it, a sixteenth of the documents is searched alone: the k-th best score there is
one that the k-th best of all reaches too, so partitions start with it and give off little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import blocks, folded_words, stored, text_slices, texts
from candlewick.session import ship_package

BEST = 50
#: Bytes of items that are searched together; more are searched in several parts.
ITEM_BYTES = 256 << 10
#: Documents whose impacts a task holds at a time, and how many nodes one node has below it.
BLOCK_DOCS, DOC_FANOUT, DOC_HEIGHTS = 1024, 4, 4
ITEM_FANOUT = 8
#: One document in so many is searched first.
FIRST_SHARE = 16


def weights(n_docs: int, doc_counts: np.ndarray) -> np.ndarray:
    """The weight of terms that stand in ``doc_counts`` of ``n_docs`` documents."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_counts + 1))).astype(np.int64)


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What a term adds to a score, before its weight, by its count in a document of ``lengths`` words."""
    norm = 50 + 50 * lengths * n_docs // n_words
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


class Search:
    """The ``k`` best documents of every item among those added; equal scores by ascending id.

    ``items`` holds each item's terms as positions in ``weight``; ``least`` holds a score for every item
    that is known to be reached by its k-th best document, or 1.
    """

    def __init__(self, items: list[np.ndarray], weight: np.ndarray, k: int, least: np.ndarray):
        # Items with the same weighty terms stand together, so their common node bounds them closely.
        heaviest = [tuple(terms[np.argsort(-weight[terms], kind="stable")][:8].tolist()) for terms in items]
        self.order = sorted(range(len(items)), key=heaviest.__getitem__)
        self.k, self.least = k, least[self.order].astype(np.float64)
        self.best: list[list[tuple]] = [[] for _ in items]
        self.weight = weight.astype(np.float64)
        self.levels = [[(items[i], self.weight[items[i]]) for i in self.order]]
        while len(self.levels[-1]) > ITEM_FANOUT:
            below = self.levels[-1]
            self.levels.append([self._union(below[i:i + ITEM_FANOUT]) for i in range(0, len(below), ITEM_FANOUT)])

    @staticmethod
    def _union(nodes: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        terms = reduce(np.union1d, (terms for terms, _ in nodes))
        most = np.zeros(len(terms))
        for own, heights in nodes:
            at = np.searchsorted(terms, own)
            most[at] = np.maximum(most[at], heights)
        return terms, most

    def add(self, ids: list, rows: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        """Search up to ``BLOCK_DOCS`` documents; ``rows, terms, impact`` list the terms in them."""
        # Documents whose weightiest terms agree become neighbours.
        value = impact * self.weight[terms]
        by_value = np.lexsort((-value, rows))
        first = by_value[np.searchsorted(rows[by_value], np.arange(len(ids)))]
        place = np.empty(len(ids), np.int64)
        place[np.lexsort((-value[first], terms[first]))] = np.arange(len(ids))
        self.ids = [ids[i] for i in np.argsort(place)]
        width = -(-len(ids) // DOC_FANOUT ** (DOC_HEIGHTS - 1)) * DOC_FANOUT ** (DOC_HEIGHTS - 1)
        peaks = np.zeros((len(self.weight), width))
        peaks[terms, place[rows]] = impact
        self.peaks = [peaks]
        for _ in range(DOC_HEIGHTS - 1):
            self.peaks.append(self.peaks[-1].reshape(len(self.weight), -1, DOC_FANOUT).max(axis=2))
        top = len(self.levels) - 1
        for node in range(len(self.levels[top])):
            self._visit(top, node, DOC_HEIGHTS - 1, np.arange(self.peaks[-1].shape[1]))

    def _visit(self, height: int, node: int, doc_height: int, groups: np.ndarray) -> None:
        terms, most = self.levels[height][node]
        # Whole numbers far below 2 ** 53, so the sums are exact; between two leaves the bound is the score.
        bounds = most @ self.peaks[doc_height][terms[:, None], groups]
        span = ITEM_FANOUT ** height
        near = bounds >= self.least[node * span:(node + 1) * span].min()
        if not near.any():
            return
        groups = groups[near]
        if not height and not doc_height:
            self._keep(node, groups, bounds[near])
            return
        if doc_height:
            groups = (groups[:, None] * DOC_FANOUT + np.arange(DOC_FANOUT)).ravel()
        if height:
            for below in range(node * ITEM_FANOUT, min((node + 1) * ITEM_FANOUT, len(self.levels[height - 1]))):
                self._visit(height - 1, below, max(doc_height - 1, 0), groups)
        else:
            self._visit(0, node, doc_height - 1, groups)

    def _keep(self, node: int, docs: np.ndarray, scores: np.ndarray) -> None:
        if len(scores) > self.k:
            enough = scores >= np.partition(scores, -self.k)[-self.k]
            docs, scores = docs[enough], scores[enough]
        best = self.best[node]
        best += [(-int(score), self.ids[doc] is not None, self.ids[doc]) for doc, score in zip(docs.tolist(), scores.tolist())]
        best.sort()
        del best[self.k:]
        if len(best) == self.k:
            self.least[node] = max(self.least[node], -best[-1][0])

    def found(self) -> Iterator[tuple[int, object, int]]:
        """Item position, document id and score of everything kept."""
        for item, best in zip(self.order, self.best):
            for score, _, doc in best:
                yield item, doc, -score


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of documents with a word: all words, and how often those of ``vocabulary`` occur.

    ``terms`` and ``counts`` are packed 32-bit integers; a vocabulary numbers its words from 1.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value.get
        for part in text_slices(batches):
            rows, sizes, terms, counts = [], [], [], []
            for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                words = folded_words(text)
                if words:
                    found = np.fromiter(filter(None, map(known, words)), np.int32)
                    each, times = np.unique(found, return_counts=True)
                    rows.append(i)
                    sizes.append(len(words))
                    terms.append((each - 1).tobytes())
                    counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
                 pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "n", "terms", "counts"])

    rows = texts(docs)
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n bigint, terms binary, counts binary")


def _totals(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term stands, then the number of documents and of their words."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
            sums[:size] += np.bincount(terms, minlength=size)
            sums[size:] += batch.num_rows, batch.column("n").to_numpy().sum()
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["at", "n"])

    totals = np.zeros(size + 2, np.int64)
    for at, n in counted.select("n", "terms").mapInArrow(add, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    return totals


def _search_block(docs: DataFrame, items: pa.Table, id_type: str, k: int) -> DataFrame:
    """``item_id, doc_id, score`` with at least the ``k`` best documents of every item."""
    spark = docs.sparkSession
    names, item_terms = [], []
    vocabulary: dict[bytes, int] = {}
    for i, (item, text) in enumerate(zip(items.column("id").to_pylist(), items.column("text").to_pylist())):
        terms = {vocabulary.setdefault(word, len(vocabulary) + 1) - 1 for word in folded_words(text.encode())}
        if names and item == items.column("id")[names[-1]].as_py():
            terms |= item_terms.pop()
            names.pop()
        names.append(i)
        item_terms.append(terms)
    ids = items.column("id").take(pa.array(names, pa.int64())).combine_chunks()
    item_terms = [np.array(sorted(terms), np.int64) for terms in item_terms]

    counted = stored(count_terms(docs, vocabulary), "terms")
    *doc_counts, n_docs, n_words = _totals(counted, len(vocabulary)).tolist()
    weight = weights(n_docs, np.array(doc_counts, np.int64))
    with_terms = counted.filter("octet_length(terms) > 0")

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        held = spark.sparkContext.broadcast((item_terms, weight, least, ids))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_terms, weight, least, ids = held.value
            best = Search(item_terms, weight, k, least)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_DOCS):
                    part = batch.slice(start, BLOCK_DOCS)
                    packed = part.column("terms").to_pylist()
                    docs = np.repeat(np.arange(len(packed)), [len(x) // 4 for x in packed])
                    terms, counts = (np.frombuffer(b"".join(x), np.int32).astype(np.int64)
                                     for x in (packed, part.column("counts").to_pylist()))
                    lengths = part.column("n").to_numpy()[docs]
                    best.add(part.column("doc_id").to_pylist(), docs, terms, impacts(counts, lengths, n_docs, n_words))
            items, docs, scores = zip(*found) if (found := list(best.found())) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int64()), ids.take(pa.array(items, pa.int64())), pa.array(docs, doc_type), pa.array(scores, pa.int64())],
                ["item", "item_id", "doc_id", "score"])

        return rows.mapInArrow(run, f"item bigint, item_id {id_type}, doc_id {rows.schema['doc_id'].dataType.simpleString()}, score bigint")

    doc_type = counted.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    least = np.ones(len(item_terms), np.int64)
    first = search(with_terms.filter(F.xxhash64("n", "terms", "counts") % FIRST_SHARE == 0), least)
    ranks = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for item, score in first.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    return search(with_terms, least).drop("item")


def search(docs: DataFrame, items: DataFrame, k: int = BEST, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item, fewer if fewer share a term with it.

    ``docs`` holds ``doc_id, text``.  Terms are runs of ASCII letters, digits and characters beyond ASCII,
    with A-Z lower-cased; each counts once in an item.  Equal scores come by ascending ``doc_id``, a null id
    first.  Items with the same id are one item with the terms of all its rows; items without a
    term, null and empty texts find nothing.  Repeated documents are ranked one by one.
    """
    ship_package(docs.sparkSession)
    id_type = items.schema[item_id].dataType.simpleString()
    found = [_search_block(docs, part, id_type, k) for part in blocks(items, item_id, item_text, ITEM_BYTES)]
    if not found:
        found = [docs.select(F.lit(None).cast(id_type).alias("item_id"), "doc_id", F.lit(0).cast("bigint").alias("score")).limit(0)]
    ranks = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")

"""Finding benchmark questions and answers inside documents.

Every run of ``WINDOW_WORDS`` words of a benchmark text becomes a pattern of one Aho-Corasick
automaton, shorter texts as a whole.  Normalising a text leaves three characters for each word of the benchmark, from
small alphabets that keep the automaton narrow, and one for any other word.  Each document is read through the automaton once in that form, and
the words that a pattern covers are then placed in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import blocks, folded_words, stored, text_slices, texts
from candlewick.session import ship_package

WINDOW_WORDS = 10
#: Bytes of benchmark texts in one automaton, which takes up to a few hundred times as many; more are read in several passes.
ITEM_BYTES = 512 << 10
#: The words of ``folded_words`` in a text as it is.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


#: The character of words that no benchmark text has.
_OTHER = "\x01"


def spellings(words: set[bytes]) -> dict[bytes, str]:
    """Three characters for each word, one from each of three equally large alphabets; the first lies below the others."""
    base = 1
    while base ** 3 < len(words):
        base += 1
    return {word: chr(2 + k % base) + chr(2 + base + k // base % base) + chr(2 + 2 * base + k // base ** 2)
            for k, word in enumerate(sorted(words))}


class Windows:
    """The automaton over all windows of ``items``, for each the positions of the items that hold it and its number of words."""

    def __init__(self, items: tuple[bytes, ...], window: int):
        split = [folded_words(item) for item in items]
        self.spelled = spellings(set().union(*split))
        self.later = 1 + max((ord(s[0]) for s in self.spelled.values()), default=0)
        owners: dict[str, set[int]] = {}
        for k, item in enumerate(split):
            words = [self.spelled[word] for word in item]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault("".join(words[at:at + window]), set()).add(k)
        self.sizes = np.array([len(spelled) // 3 for spelled in owners])
        self.owners = [sorted(own) for own in owners.values()]
        self.automaton = ahocorasick.Automaton()
        for k, spelled in enumerate(owners):
            self.automaton.add_word(spelled, k)
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[int]]:
        """Stretches of ``words`` that windows cover, and the positions of their items."""
        spelled = "".join(map(self.spelled.get, words, repeat(_OTHER))) if self.owners else ""
        matches = list(self.automaton.iter(spelled)) if spelled else []
        if not matches:
            return [], []
        ends, windows = np.array(matches).T
        last = np.cumsum(np.frombuffer(spelled.encode("utf-32-le"), np.uint32) < self.later)[ends] - 1
        starts = last + 1 - self.sizes[windows]
        return list(zip(starts.tolist(), (last + 1).tolist())), sorted({k for w in set(windows.tolist()) for k in self.owners[w]})


@lru_cache(1)
def windows_of(items: tuple[bytes, ...], window: int) -> Windows:
    """The windows of a job, which a worker keeps from task to task."""
    return Windows(items, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans`` for every row of ``docs``, repeated rows included.

    ``docs`` holds ``doc_id, text``.  Words are runs of ASCII letters, digits and characters beyond ASCII, and
    A-Z equals a-z.  ``items`` lists the ids, each once, of benchmark texts with a window in the document,
    ``n_hit`` counts the words that windows cover, and ``spans`` holds where these stand in the
    text, in code points with the end exclusive.  Null and empty texts have no words; benchmark rows without
    words match nothing, and those without an id count as one item without an id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = items.schema[item_id].dataType.simpleString()
    rows = texts(docs).select("*", F.lit(0).cast("bigint").alias("n_words"), F.expr(f"cast(array() as array<{id_type}>)").alias("items"),
                              F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                              F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    parts = list(blocks(items, item_id, item_text, ITEM_BYTES)) or [items.select(
        F.col(item_id).alias("id"), F.col(item_text).alias("text")).limit(0).toArrow()]
    for k, part in enumerate(parts):
        rows = _scan(rows, part, window)
        if k + 1 < len(parts):
            rows = stored(rows, "scanned")
    return rows.select("doc_id", "n_words", F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
                       "items", "spans")


def _scan(rows: DataFrame, items: pa.Table, window: int) -> DataFrame:
    """Add what one automaton finds to the ``items``, ``hits`` (words) and ``spans`` found before."""
    held = rows.sparkSession.sparkContext.broadcast(
        (items.column("id").to_pylist(), tuple(text.encode() for text in items.column("text").to_pylist())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, contents = held.value
        windows = windows_of(contents, window)
        for part in text_slices(batches):
            n_words, known, hits, spans = [], *(part.column(c).to_pylist() for c in ("items", "hits", "spans"))
            for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                words = folded_words(text)
                n_words.append(len(words))
                covered, found = windows.find(words)
                if covered:
                    stretches = _merged([*((s["start"], s["end"]) for s in hits[i]), *covered])
                    places = [m.span() for m in WORD.finditer(text.decode())]
                    hits[i] = [{"start": start, "end": end} for start, end in stretches]
                    spans[i] = [{"start": places[start][0], "end": places[end - 1][1]} for start, end in stretches]
                    known[i] += [ids[k] for k in found if ids[k] not in known[i]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.array(n_words, pa.int64()), pa.array(known, part.schema.field("items").type),
                 pa.array(hits, _SPAN), pa.array(spans, _SPAN)], ["doc_id", "text", "n_words", "items", "hits", "spans"])

    return rows.mapInArrow(scan, rows.schema)

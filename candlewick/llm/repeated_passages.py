"""Passages that repeat across documents, found with a sparse suffix array.

Of all suffixes (texts read from a word onward) only those at minimisers are kept: a
word whose next ``PROBE_WORDS`` words have the smallest hash within a window.  The
choice depends on nothing but the words around, so every passage of ``MIN_WORDS``
words keeps the same suffix wherever it stands.  The suffixes are sorted, neighbours
with the same opening words are compared, and the match is extended to both sides.

Where a match ends near a suffix, one that sorts further away may share more on the other
side.  For these few, and those at the edges of sorted partitions, every passage of
``MIN_WORDS`` words around them is looked up among the suffixes with the same opening, so
no repeat is missed however many texts share a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.corpus import stored, text_slices, texts
from candlewick.session import ship_package

MIN_WORDS = 50
WINDOW = 25
PROBE_WORDS = MIN_WORDS - WINDOW + 1
#: Words on either side of the opening that complete a passage; each is held as 16 bits of its hash.
SIDE = MIN_WORDS - PROBE_WORDS
_ODD, _NONE = 0x9E3779B97F4A7C15, np.iinfo(np.uint64).max
_SUFFIX = "opening bigint, doc_id bigint, at int, room_left int, room_right int, before binary, beyond binary"


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` over every run of ``size`` values; runs past the end are cut short."""
    out, width = values.copy(), 1
    while width < size:
        step = min(width, size - width)
        out[:-step] = pick(out[:-step], out[step:])
        width += step
    return out


def minimisers(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes and the hash of their opening words.

    ``hashes`` holds the word hashes of several texts in a row, ``lengths`` their sizes.
    """
    n, probe = len(hashes), PROBE_WORDS
    if n < probe:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(probe, _ODD, np.uint64))
    rolled = np.zeros(n - probe + 1, np.uint64)
    for k in range(probe):
        rolled += hashes[k:n - probe + 1 + k] * powers[k]
    rolled ^= rolled >> np.uint64(29)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(32)
    left = np.repeat(np.cumsum(lengths), lengths)[:len(rolled)] - np.arange(len(rolled))  # words up to the text's end
    rolled[left < probe] = _NONE
    least = _sliding(rolled, WINDOW, np.minimum)
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least])
    kept = np.flatnonzero((_sliding(padded, WINDOW, np.maximum)[:len(rolled)] == rolled) & (rolled != _NONE))
    return kept, rolled[kept]


def suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes of all texts of ``MIN_WORDS`` words or more, with the words on both sides of the opening."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            split = [text.encode().split() for text in part.column("text").to_pylist()]
            chosen = [k for k, words in enumerate(split) if len(words) >= MIN_WORDS]
            if not chosen:
                continue
            lengths = np.array([len(split[k]) for k in chosen])
            hashes = np.fromiter((h for k in chosen for h in map(xxhash.xxh3_64_intdigest, split[k])), np.uint64, lengths.sum())
            at, opening = minimisers(hashes, lengths)
            ends = np.cumsum(lengths)
            text = np.searchsorted(ends, at, side="right")
            place = at - (ends - lengths)[text]
            short = np.concatenate([np.zeros(SIDE, np.uint16), (hashes >> np.uint64(48)).astype(np.uint16), np.zeros(SIDE, np.uint16)])
            steps = np.arange(SIDE)
            before, beyond = short[(at + SIDE - 1)[:, None] - steps], short[(at + SIDE + PROBE_WORDS)[:, None] + steps]
            ids = part.column("doc_id").take(pa.array(np.array(chosen)[text]))
            room = np.minimum(lengths[text] - place - PROBE_WORDS, SIDE)
            out = pa.RecordBatch.from_arrays(
                [pa.array(opening.view(np.int64)), ids, pa.array(place.astype(np.int32)),
                 pa.array(np.minimum(place, SIDE).astype(np.int32)), pa.array(room.astype(np.int32)), _packed(before), _packed(beyond)],
                ["opening", "doc_id", "at", "room_left", "room_right", "before", "beyond"])
            for k in range(0, out.num_rows, 20_000):
                yield out.slice(k, 20_000)

    return texts(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(keep, _SUFFIX)


def _packed(words: np.ndarray) -> pa.Array:
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SIDE), len(words), [None, pa.py_buffer(np.ascontiguousarray(words))])
    return fixed.cast(pa.binary())


def _words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SIDE)


def _same(a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many words agree from the opening outwards, within the room that both texts have."""
    differ = a != b
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), SIDE), room)


def compare_neighbours(sorted_suffixes: DataFrame) -> DataFrame:
    """Suffixes that share their opening with a neighbour, with the longest match on both sides in another document.

    The first and last suffix of each partition stay too, as their neighbours are elsewhere.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last two rows wait for the next batch: the last for its neighbour, the one before for comparison.
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            skip = 0 if held is None else held.num_rows - 1
            yield matched(table.to_batches()[0], skip, table.num_rows - 1, first)
            held, first = table.slice(max(0, table.num_rows - 2)), False
        if held is not None:
            yield matched(held.combine_chunks().to_batches()[0], held.num_rows - 1, held.num_rows, False, True)

    def matched(rows: pa.RecordBatch, start: int, end: int, first: bool, last: bool = False) -> pa.RecordBatch:
        opening, doc = rows.column("opening").to_numpy(), rows.column("doc_id").to_numpy(zero_copy_only=False)
        room = [rows.column(c).to_numpy() for c in ("room_left", "room_right")]
        shared = np.flatnonzero(opening[1:] == opening[:-1])
        best = np.zeros((len(opening), 3), np.int64)
        best[:, 2] = -1
        keep = np.zeros(len(opening), bool)
        keep[shared] = keep[shared + 1] = True
        other = shared[doc[shared] != doc[shared + 1]]
        if len(other):
            sides = [_words(rows.column(c).take(pa.array(np.concatenate([other, other + 1])))) for c in ("before", "beyond")]
            n = len(other)
            left, right = (_same(s[:n], s[n:], np.minimum(r[other], r[other + 1])) for s, r in zip(sides, room))
            for own, partner in ((other, other + 1), (other + 1, other)):
                better = left + right > best[own, 0] + best[own, 1] - (best[own, 2] < 0)
                best[own[better]] = np.stack([left, right, partner], axis=1)[better]
        keep[0] |= first
        keep[-1] |= last
        chosen = np.arange(start, end)[keep[start:end]]
        partner = best[chosen, 2]
        partner_id = pa.array(doc[np.maximum(partner, 0)].astype(np.int64), pa.int64(), mask=partner < 0) if len(doc) else None
        taken = rows.take(pa.array(chosen))
        return pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(best[chosen, 0].astype(np.int32)), pa.array(best[chosen, 1].astype(np.int32)), partner_id],
            [*taken.schema.names, "left", "right", "other_id"])

    return sorted_suffixes.mapInArrow(compare, _SUFFIX + ", `left` int, `right` int, other_id bigint")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start_word, end_word, other_id``: every stretch of words that other documents repeat.

    A stretch is covered by passages of ``MIN_WORDS`` or more words that stand in another
    document too, the first occurrence included; ``other_id`` is one such document.  Words
    are parted by ASCII white space and counted from 0, the end exclusive.  Rows with the
    same id are one document; rows without an id, short, null and empty texts have no passages.
    """
    order = ["opening", "beyond", "doc_id", "at"]
    kept = suffixes(docs.filter("doc_id is not null")).repartitionByRange(*order).sortWithinPartitions(*order)
    near = stored(compare_neighbours(kept), "suffixes")
    enough = F.col("left") + F.col("right") >= SIDE
    whole = (F.col("left") == F.col("room_left")) & (F.col("right") == F.col("room_right"))
    unsure = near.filter(~whole)

    # Every passage of MIN_WORDS words around an unsure suffix, told by the words it takes from both sides.
    takes = F.sequence(F.lit(0), F.lit(SIDE))
    fits = F.filter(takes, lambda k: (k <= F.col("room_left")) & (SIDE - k <= F.col("room_right")))
    passages = near.join(unsure.select("opening").distinct(), "opening", "left_semi").select(
        "*", F.explode(fits).alias("taken")).select(
        "opening", "doc_id", "at", whole.alias("sure"), "taken", F.xxhash64(
            "taken", F.expr("substring(before, 1, 2 * taken)"), F.expr(f"substring(beyond, 1, 2 * ({SIDE} - taken))")).alias("passage"))
    shared = passages.groupBy("opening", "passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    more = passages.filter("not sure").join(shared, ["opening", "passage"]).select(
        "doc_id", "at", F.col("taken").alias("left"), (SIDE - F.col("taken")).alias("right"),
        F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low")).alias("other_id"))

    found = near.filter(enough).select("doc_id", "at", "left", "right", "other_id").unionByName(more).select(
        "doc_id", (F.col("at") - F.col("left")).alias("start_word"),
        (F.col("at") + PROBE_WORDS + F.col("right")).alias("end_word"), "other_id")
    by_start = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("start_word") > F.coalesce(reach, F.lit(-1))).cast("int")
    stretches = found.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(by_start))
    return stretches.groupBy("doc_id", "stretch").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id")).drop("stretch")

"""Packing documents into token sequences of a fixed capacity.

Documents are tokenised and cut into pieces no longer than a sequence.  In the same step each
partition packs its pieces best-fit, longest first, and gives off the sequences
that are nearly full.  The others go on as items of their own: as few partitions as
can hold them pack them again, until one partition does or packing stops
helping.  A task packs at most ``ITEMS_PER_TASK`` items at a time.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.llm.byte_bpe import BEYOND_LATIN, KEPT_WORDS, LETTER, NUMBER, SHORT_BYTES, SPACE, ShortWords
from candlewick.llm.corpus import stored, text_slices, texts, tokenizer_file
from candlewick.session import ship_package

CAPACITY = 4096
#: A sequence with at most this share of its capacity left is given off at once.
SLACK = 1 / 512
#: Items that one task packs at a time.
ITEMS_PER_TASK = 200_000
#: Bytes of items, with all that they carry, that a task holds at a time.
BYTES_PER_TASK = 32 << 20

#: str.split() also parts words at these control characters, which a tokenizer keeps.
_KEPT_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(r"[ \t-\r]+")
#: What the tokenizer splits lower-case texts of characters below U+0100 into.
_LATIN_PARTS = re.compile(f"[{LETTER}]+|'(?:s|t|re|ve|m|ll|d)|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class WordIds:
    """Token ids of texts, by a lower-casing byte-level tokenizer that marks the ends of words.

    A worker keeps the words it has encoded from task to task.  Latin texts
    need no normalising but lower case, so the merges are applied here to all their new words side by side, which
    is much faster than the tokenizer's whole chain.  The words of other texts take the chain, and so do whole
    texts that hold one of its special tokens.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        told = json.loads(content)
        self.special = [token["content"] for token in told["added_tokens"]]
        vocabulary, end = told["model"]["vocab"], told["model"]["end_of_word_suffix"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in told["model"]["merges"]]
        letters = _byte_letters()
        self.short = ShortWords([vocabulary[c] for c in letters],
                                {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)},
                                [vocabulary[c + end] for c in letters], [vocabulary[a + b] for a, b in pairs])
        self.known: dict[str, bytes] = {}

    def chain(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: set[str], words: set[str]) -> dict[str, bytes]:
        """The ids of at least these parts of lower-case Latin texts and these words of others."""
        if len(self.known) + len(parts) + len(words) > KEPT_WORDS:
            self.known.clear()
        fresh, other = parts.difference(self.known), words.difference(self.known)
        long = [part for part in fresh if len(part) > SHORT_BYTES]
        other.update(long)
        short = list(fresh.difference(long))
        self.known.update(zip(short, self.short.encode(list(map(str.encode, short)))))
        self.known.update(zip(other, self.chain(list(other))))
        return self.known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        whole, latin, split = [], [], []
        for k, text in enumerate(texts):
            if any(token in text for token in self.special):
                whole.append(k)
                split.append([])
            elif BEYOND_LATIN.search(text):
                split.append(_SPACES.split(text) if _KEPT_CONTROLS.search(text) else text.split())
            else:
                latin.append(k)
                split.append(_LATIN_PARTS.findall(text.lower()))
        others = set(range(len(texts))).difference(latin)
        known = self.learn(set().union(*map(split.__getitem__, latin)), set().union(*map(split.__getitem__, others)))
        ids = [b"".join(map(known.__getitem__, parts)) for parts in split]
        for k in whole:
            ids[k] = self.chain([texts[k]])[0]
        return ids


@lru_cache(1)
def word_ids(content: bytes) -> WordIds:
    return WordIds(content)


def _cutter(spark: SparkSession, tokenizer: bytes | None, end_id: int, capacity: int, digests: bool):
    """A function that turns Arrow batches of ``doc_id, text`` into batches of pieces."""
    ship_package(spark)
    held = spark.sparkContext.broadcast(tokenizer or tokenizer_file("word_bpe_49k.json"))
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, piece, start, ids = [], [], [], []
            for i, whole in enumerate(word_ids(held.value).encode(part.column("text").to_pylist())):
                whole += end
                for k, at in enumerate(range(0, len(whole), 4 * capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    ids.append(whole[at:at + 4 * capacity])
            last = pa.array(map(zlib.crc32, ids), pa.int64()) if digests else pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), last],
                ["doc_id", "piece", "start", "length", "ids_crc32" if digests else "token_ids"])

    return cut


def _piece_type(rows: DataFrame, digests: bool) -> StructType:
    last = "ids_crc32 bigint" if digests else "token_ids binary"
    return StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *StructType.fromDDL(
        f"piece int, start bigint, length bigint, {last}").fields])


def cut_documents(docs: DataFrame, tokenizer: bytes | None = None, end_id: int = 1, capacity: int = CAPACITY,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` of every document's tokens and the ``end_id`` after them.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file that lower-cases, drops white
    space, and splits words and marks their ends as the default, ``word_bpe_49k.json``, does.  Its special tokens count
    as such where a text holds them.  Only documents longer than ``capacity`` are cut; a null or empty text is a
    piece of one token.  Ids are packed little-endian unsigned 32-bit integers.
    """
    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(_cutter(docs.sparkSession, tokenizer, end_id, capacity, False), _piece_type(rows, False))


def pack_documents(docs: DataFrame, tokenizer: bytes | None = None, end_id: int = 1, capacity: int = CAPACITY,
                   digests: bool = False) -> DataFrame:
    """The pieces of :func:`cut_documents` with their place in a sequence, as :func:`pack` gives it.

    Cutting and the first packing share one Python worker.  With ``digests``, ``ids_crc32`` takes the place of the ids.
    """
    rows = texts(docs)
    return _pack(rows, _piece_type(rows, digests), capacity, _cutter(docs.sparkSession, tokenizer, end_id, capacity, digests))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions: longest item first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r tokens left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every row is placed exactly once, without gaps inside a sequence; rows may
    repeat.  Columns of those two names in the input are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("bigint"))
    return _pack(pieces, pieces.schema, capacity, iter)


def _pack(rows: DataFrame, piece: StructType, capacity: int, cut) -> DataFrame:
    """Pack the pieces that ``cut`` makes of the Arrow batches of ``rows``."""
    ship_package(rows.sparkSession)
    names = piece.names
    schema = f"length bigint, members array<{piece.simpleString()}>"

    def merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def items() -> Iterator[pa.RecordBatch]:
            for batch in cut(batches):
                whole = pa.StructArray.from_arrays(batch.columns, names)
                ones = pa.ListArray.from_arrays(pa.array(range(batch.num_rows + 1), pa.int32()), whole)
                yield pa.RecordBatch.from_arrays([batch.column("length"), ones], ["length", "members"])

        yield from merge(items())
        pa.default_memory_pool().release_unused()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows, size = rows + batch.num_rows, size + batch.nbytes
            if rows >= ITEMS_PER_TASK or size >= BYTES_PER_TASK:
                yield from packed(held)
                held, rows, size = [], 0, 0
        if rows:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = table.column("length").to_numpy()
        bins = best_fit(lengths, capacity)
        order = np.fromiter((i for items in bins for i in items), np.int64, len(lengths))
        firsts = np.cumsum([0, *map(len, bins)])
        taken = table.column("members").combine_chunks().take(pa.array(order))
        taken = taken.chunk(0) if isinstance(taken, pa.ChunkedArray) else taken
        ends = taken.offsets.to_numpy()
        members = pa.ListArray.from_arrays(pa.array((ends - ends[0])[firsts], pa.int32()), taken.flatten())
        sums = np.add.reduceat(lengths[order], firsts[:-1])
        whole = pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), members], ["length", "members"])
        for k in range(0, whole.num_rows, 2000):
            yield whole.slice(k, 2000)

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, ends = batch.column("members"), batch.column("members").offsets.to_numpy()
            sizes, rows = np.diff(ends), members.flatten()
            lengths = rows.field("length").to_numpy()
            before = np.cumsum(lengths) - lengths
            offset = before - np.repeat(before[(ends - ends[0])[:-1]], sizes)
            sequence = np.repeat(batch.column("sequence_id").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    full = F.col("length") >= int(capacity * (1 - SLACK))
    current = stored(rows.mapInArrow(merge_pieces, schema), "packing")
    bins, left = current.filter(full), current.filter(~full)
    count, tasks, before = left.count(), 0, 0
    while count > 1 and tasks != 1 and not (tasks and count > 0.98 * before):
        tasks, before = -(-count // ITEMS_PER_TASK), count
        current = stored(left.repartition(tasks).mapInArrow(merge, schema), "packing")
        bins, left = bins.unionByName(current.filter(full)), current.filter(~full)
        count = left.count()
    numbered = bins.unionByName(left).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.mapInArrow(unfold, StructType([*piece.fields, StructField("sequence_id", LongType()),
                                                   StructField("offset", LongType())]))

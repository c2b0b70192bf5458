"""Byte-level BPE encoding and decoding by merge replay.

Spark counts the words of the corpus, and the merges are replayed once over the most frequent ones together:
an index leads from each mergeable pair of tokens to the positions where it stands, the
lowest rank is applied first, and only the neighbours of a merged pair are looked at again.  The ids of
these words travel to all workers.  The many rare words are encoded where they stand, all new ones of
a text slice side by side: each step merges the lowest-ranked pair of every word.

Token ids are stored packed, as little-endian unsigned 32-bit integers in a
binary column: four bytes a token, readable with ``numpy.frombuffer``.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import text_slices, texts, tokenizer_file
from candlewick.session import ship_package

#: How the rank files' texts are split into words before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of characters below U+0100, written with their letters, numbers and white space.
SPACE, NUMBER = r"\t-\r \x85\xa0", "0-9\xb2\xb3\xb9\xbc-\xbe"
LETTER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_LATIN = re.compile(f" ?[{LETTER}]+|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
BEYOND_LATIN = re.compile("[^\x00-\xff]")
_ANY = regex.compile(SPLIT_PATTERN)
#: Words of the corpus whose ids are worked out once for all workers.
FREQUENT_WORDS = 200_000
#: Other words whose ids a worker keeps between slices; beyond it starts afresh.
KEPT_WORDS = 150_000
#: Bytes of text that are split into words at a time; the words take many times as much.
SLICE_BYTES = 2 << 20
#: Words of more bytes are encoded with the index of pairs, which takes a time in proportion to their length.
SHORT_BYTES = 32


def split_words(text: str) -> list[str]:
    """The words that ``SPLIT_PATTERN`` finds."""
    return (_ANY if BEYOND_LATIN.search(text) else _LATIN).findall(text)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_table(ranks: dict[bytes, int]) -> dict[int, int]:
    """The rank of every pair of tokens that merges into one, keyed by both ids in 32 bits each."""
    table = {}
    for token, rank in ranks.items():
        for k in range(1, len(token)):
            left, right = ranks.get(token[:k]), ranks.get(token[k:])
            if left is not None and right is not None:
                table[left << 32 | right] = rank
    return table


def replay_merges(words: Iterable[bytes], byte_ids: list[int], merges: dict[int, int]) -> list[array]:
    """The ids of each word, with all merges applied in rank order across the words.

    ``byte_ids`` holds the id of each single byte, ``merges`` comes from ``merge_table``.
    """
    token: list[int] = []  # -1 where a token was merged into the one before it
    after: list[int] = []
    before: list[int] = []
    starts, rank_of = [], merges.get
    places: dict[int, list[int]] = defaultdict(list)  # rank of a pair -> positions of its left token
    for word in words:
        at = len(token)
        starts.append(at)
        if word:
            ids = [byte_ids[b] for b in word]
            token += ids
            before += range(at - 1, at + len(ids) - 1)
            after += range(at + 1, at + len(ids) + 1)
            before[at] = after[-1] = -1
            for left, right in zip(ids, ids[1:]):
                if (rank := rank_of(left << 32 | right)) is not None:
                    places[rank].append(at)
                at += 1
    pending = list(places)
    heapq.heapify(pending)
    while pending:
        rank = heapq.heappop(pending)
        here = sorted(places.pop(rank))
        for k, at in enumerate(here):
            right = after[at]
            if right < 0 or token[at] < 0 or rank_of(token[at] << 32 | token[right]) != rank:
                continue  # a neighbour was merged meanwhile
            token[at], token[right] = rank, -1
            after[at] = beyond = after[right]
            lowest = rank
            if beyond >= 0:
                before[beyond] = at
                if (new := rank_of(rank << 32 | token[beyond])) is not None:
                    if new not in places:
                        heapq.heappush(pending, new)
                    places[new].append(at)
                    lowest = min(lowest, new)
            left = before[at]
            if left >= 0 and (new := rank_of(token[left] << 32 | rank)) is not None:
                if new not in places:
                    heapq.heappush(pending, new)
                places[new].append(left)
                lowest = min(lowest, new)
            if lowest < rank and k + 1 < len(here):  # the new pair comes first
                places[rank] = here[k + 1:]
                heapq.heappush(pending, rank)
                break
    out = []
    for start, end in zip(starts, [*starts[1:], len(token)]):
        out.append(array("I", [t for t in token[start:end] if t >= 0]))
    return out


class ShortWords:
    """Encodes many short words side by side.

    ``byte_ids`` holds the id of each single byte, ``last_ids`` that of a word's last byte if it differs.
    ``merges`` gives the rank of pairs of tokens, and ``merged`` the token of each rank if that isn't the rank itself.
    """

    def __init__(self, byte_ids: list[int], merges: dict[int, int], last_ids: list[int] | None = None, merged: list[int] | None = None):
        self.byte_ids, self.last_ids = np.array(byte_ids, np.int64), np.array(last_ids or byte_ids, np.int64)
        self.merged = None if merged is None else np.array(merged, np.int64)
        order = sorted(merges)
        self.pairs, self.ranks = np.array([*order, np.iinfo(np.int64).max]), np.array([merges[p] for p in order] + [0])
        self.none = np.iinfo(np.int32).max

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or ``none``."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.none)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word."""
        out, by_size = [b""] * len(words), defaultdict(list)
        for k, word in enumerate(words):
            by_size[len(word)].append(k)
        for size, places in by_size.items():
            if not size:
                continue
            letters = np.frombuffer(b"".join([words[k] for k in places]), np.uint8).reshape(-1, size)
            tokens = np.concatenate([self.byte_ids[letters[:, :-1]], self.last_ids[letters[:, -1:]]], axis=1)
            places = np.array(places)
            ranks = self.rank(tokens[:, :-1], tokens[:, 1:])
            # Every word left has as many tokens as the others, one fewer after each step.
            while len(places):
                if tokens.shape[1] > 1:
                    at = ranks.argmin(axis=1)
                    least = ranks[np.arange(len(at)), at]
                    done = least == self.none
                else:
                    done = np.ones(len(places), bool)
                if done.any():
                    packed = tokens[done].astype("<u4").tobytes()
                    width = 4 * tokens.shape[1]
                    for k, place in enumerate(places[done].tolist()):
                        out[place] = packed[k * width:(k + 1) * width]
                    tokens, ranks, places = tokens[~done], ranks[~done], places[~done]
                    if not len(places):
                        break
                    at, least = at[~done], least[~done]
                rows, columns = np.arange(len(at)), np.arange(tokens.shape[1] - 1)
                tokens = np.where(columns <= at[:, None], tokens[:, :-1], tokens[:, 1:])
                new = least if self.merged is None else self.merged[least]
                tokens[rows, at] = new
                ranks = np.where(columns[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
                left, right = np.flatnonzero(at > 0), np.flatnonzero(at < tokens.shape[1] - 1)
                ranks[left, at[left] - 1] = self.rank(tokens[left, at[left] - 1], new[left])
                ranks[right, at[right]] = self.rank(new[right], tokens[right, at[right] + 1])
        return out


class Encoder:
    """Byte ids and merges of a rank file and the words encoded so far, which a worker keeps from task to task."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.byte_ids, self.merges = [ranks[bytes([b])] for b in range(256)], merge_table(ranks)
        self.short = ShortWords(self.byte_ids, self.merges)
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[str]) -> list[bytes]:
        return list(map(array.tobytes, replay_merges(map(str.encode, words), self.byte_ids, self.merges)))

    def learn(self, split: list[list[str]], frequent: dict[str, bytes]) -> dict[str, bytes]:
        """The ids of all words in ``split``."""
        if len(self.known) > len(frequent) + KEPT_WORDS or not self.known:
            self.known = dict(frequent)
        fresh = set().union(*split).difference(self.known)
        short = [word for word in fresh if len(word) <= SHORT_BYTES // 4]
        long = list(fresh.difference(short))
        short += [word for word in long if len(word.encode()) <= SHORT_BYTES]
        long = [word for word in long if len(word.encode()) > SHORT_BYTES]
        self.known.update(zip(short, self.short.encode(list(map(str.encode, short)))))
        self.known.update(zip(long, self.replay(long)))
        return self.known


@lru_cache(1)
def encoder(content: bytes) -> Encoder:
    return Encoder(content)


def frequent_words(rows: DataFrame, ranks: Broadcast, most: int = FREQUENT_WORDS) -> dict[str, bytes]:
    """The packed ids of the ``most`` frequent words of all texts, so many at most; the merges are replayed over them once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            found = Counter(chain.from_iterable(map(split_words, part.column("text").to_pylist())))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [word for batch in batches for word in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(encoder(ranks.value).replay(words), pa.binary())], ["word", "ids"])

    counted = rows.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # A word that stands once in the corpus gains nothing from being known elsewhere; no result depends on the choice.
    top = counted.filter((F.col("n") > 1) & (F.octet_length("word") <= SHORT_BYTES)).orderBy(F.desc("n"), "word").limit(most)
    return dict(map(tuple, top.select("word").repartition(8).mapInArrow(replay, "word string, ids binary").collect()))


def _decoded(content: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bytes that ``token_ids`` stand for."""
    token_of = {rank: token for token, rank in read_ranks(content).items()}.__getitem__
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            decoded = [b"".join(map(token_of, array("I", ids or b""))) for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"])


def encode_documents(docs: DataFrame, ranks: bytes | None = None, id_col: str = "doc_id",
                     text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``, repeated rows included.

    With ``decoded``, the same worker turns the ids back into bytes, as :func:`decode_documents` does.

    ``ranks`` is the content of a rank file, by default ``byte_bpe_50k.tiktoken``.
    Special tokens have no meaning in the texts.  Null and empty texts give no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = texts(docs, id_col, text_col)
    frequent = spark.sparkContext.broadcast(frequent_words(rows, held))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = encoder(held.value)
        for part in text_slices(batches, size=SLICE_BYTES):
            split = list(map(split_words, part.column("text").to_pylist()))
            known = words_of.learn(split, frequent.value)
            ids = [b"".join(map(known.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _decoded(held.value, encode(batches))

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary"
    return rows.mapInArrow(encode_and_decode, f"{schema}, decoded binary") if decoded else rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``doc_id, token_ids, decoded`` with the bytes that the tokens stand for.

    Null ids count as none.  An id that the ranks lack raises an error.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _decoded(held.value, batches)

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                   "token_ids binary, decoded binary")

"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary supplies the pieces.  Each language has a probability per
piece, learnt from its words as the vocabulary's own tokenizer cuts them.  A word's
probability under a language is the sum over every way to cut it into pieces, which
the forward algorithm gives in one pass; a text's is the product over its words.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.corpus import text_slices, texts, tokenizer_file
from candlewick.session import ship_package

UNKNOWN = "und"
#: Scored words that a worker keeps, at under 200 bytes each, and their letters; beyond either it starts afresh.
KEPT_WORDS = 800_000
KEPT_LETTERS = 32 * KEPT_WORDS
#: Added to every piece's count, so that a piece not seen in a language is only unlikely.
SMOOTHING = 0.5
#: Letters in a row, however many, are a word.
WORD = r"\p{L}+"
#: Letters after which a word's sums are scaled back to 1, long before they leave the range of a double.
SCALED_LETTERS = 8


def _about(word: str) -> int:
    """Changes along words sorted by length with every length up to 32, then with every sixteenth more or so."""
    n = len(word) - 1
    return n >> max(0, n.bit_length() - 5)


@lru_cache(1)
def _pieces(content: bytes):
    """The piece model and the ids of its pieces without their word marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return model, {model.id_to_piece(k): k for k in range(model.get_piece_size()) if not model.is_control(k)}


def learn(labelled: DataFrame, vocabulary: bytes | None = None) -> tuple[list[str], np.ndarray]:
    """Languages and the counts of every piece in each, from all rows of ``labelled`` (``text, lang``).

    Rows without a text or language teach nothing.  What comes back is one number per
    language and piece of the fixed vocabulary, however many rows there are.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(vocabulary or tokenizer_file("piece_bpe_32k.model"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _pieces(held.value)
        find, found = regex.compile(WORD).findall, {}
        for part in text_slices(batches):
            words: dict[str, Counter] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(find(text.lower()))
            for lang, counts in words.items():
                total = found.setdefault(lang, np.zeros(model.get_piece_size(), np.int64))
                ids = model.encode(list(counts), num_threads=1)
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter((i for word in ids for i in word), np.int64, int(sizes.sum()))
                np.add.at(total, flat, np.repeat(np.fromiter(counts.values(), np.int64, len(ids)), sizes))
        for lang, total in found.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "piece", "n"])

    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    size = _pieces(held.value)[0].get_piece_size()
    matrix = np.zeros((size, len(languages)))
    of = {lang: k for k, lang in enumerate(languages)}
    matrix[table.column("piece").to_numpy(), [of[x] for x in table.column("lang").to_pylist()]] = table.column("n").to_numpy()
    return languages, matrix


class Scorer:
    """Log probabilities of words under every language; a worker keeps those it has worked out."""

    def __init__(self, vocabulary: bytes, counts: np.ndarray):
        _, pieces = _pieces(vocabulary)
        share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=0)
        self.piece = pieces
        self.longest = max(map(len, pieces))
        self.share = np.concatenate([share, np.zeros((1, share.shape[1]))])  # the last row is for no piece
        self.unseen = share.min(axis=0)  # for a letter that the vocabulary lacks
        self.known: dict[str, int] = {}
        self.letters = 0
        self.logs = np.zeros((0, counts.shape[1]))

    def words(self, words: list[str]) -> np.ndarray:
        """The forward algorithm, for words of about one length together, sorted by length.

        ``sums`` has the probabilities of each word's beginnings over all their cuts, as far back as
        a piece can reach, divided by a scale whose logarithm is in ``logs``.
        """
        marked, find, none = ["▁" + word for word in words], self.piece.get, len(self.share) - 1
        ends = np.fromiter(map(len, marked), np.int64, len(marked))
        logs = np.zeros((len(words), self.share.shape[1]))
        found = np.zeros_like(logs)
        sums = deque([np.ones_like(logs)], self.longest)
        for end in range(1, len(marked[-1]) + 1):
            total = np.zeros_like(logs)
            for start, before in enumerate(sums, end - len(sums)):
                ids = np.array([find(word[start:end], none) for word in marked])
                hit = np.flatnonzero(ids != none)
                if len(hit):
                    total[hit] += before[hit] * self.share[ids[hit]]
            sums.append(np.where(total > 0, total, sums[-1] * self.unseen))
            if end >= ends[0]:
                over = ends == end
                found[over] = logs[over] + np.log(sums[-1][over])
            if end % SCALED_LETTERS == 0:
                scale = sums[-1]
                logs += np.log(scale)
                sums = deque((x / scale for x in sums), self.longest)
        return found

    def score(self, split: list[list[str]]) -> np.ndarray:
        """Per text, the sum of its words' log probabilities under each language."""
        fresh = set().union(*split).difference(self.known)
        self.letters += sum(map(len, fresh))
        if len(self.known) + len(fresh) > KEPT_WORDS or self.letters > KEPT_LETTERS:
            self.known, self.logs, fresh = {}, self.logs[:0], set().union(*split)
            self.letters = sum(map(len, fresh))
        if fresh:
            fresh = sorted(fresh, key=len)
            self.known.update(zip(fresh, range(len(self.logs), len(self.logs) + len(fresh))))
            alike = [list(words) for _, words in groupby(fresh, key=_about)]
            self.logs = np.concatenate([self.logs, *map(self.words, alike)])
        of = self.known.__getitem__
        return np.array([self.logs[np.fromiter(map(of, words), np.int64, len(words))].sum(axis=0) for words in split])


@lru_cache(1)
def _scorer(vocabulary: bytes, counts: bytes, languages: int) -> Scorer:
    return Scorer(vocabulary, np.frombuffer(counts).reshape(-1, languages))


def identify(docs: DataFrame, languages: list[str], counts: np.ndarray, vocabulary: bytes | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``; the score is the language's share of the probability.

    A null text, one without a letter, and every text if no language was learnt, get ``und``
    and 0.  Of equally likely languages the first by name is taken.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast((vocabulary or tokenizer_file("piece_bpe_32k.model"), counts.tobytes()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(WORD).findall
        for part in text_slices(batches):
            split = [find(text.lower()) for text in part.column("text").to_pylist()]
            found, share = [UNKNOWN] * len(split), np.zeros(len(split))
            if languages:
                logs = _scorer(*held.value, len(languages)).score(split)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                share = np.where([bool(words) for words in split], 1 / odds.sum(axis=1), 0.0)
                found = [languages[k] if words else UNKNOWN for k, words in zip(logs.argmax(axis=1), split)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(share)],
                                             ["doc_id", "lang_pred", "score"])

    rows = texts(docs)
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")

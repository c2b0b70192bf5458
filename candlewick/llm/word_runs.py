"""Runs: stretches of a text whose words repeat with a period.

Lyndon words lead to every run.  The first phase of Baier's suffix sorter gives, for every position, the
length of the longest Lyndon word that starts there; done for both orders of the alphabet, one of
them holds a root of each run.  A root and its next copy are extended to both sides as far
as the words agree, by names given to all stretches of 1, 2, 4, 8 ... words.

A word of a long run stands in a short stretch of words that occurs again in the same text, so
only such parts of a text are sorted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlewick.llm.corpus import text_slices, texts
from candlewick.session import ship_package

MIN_WORDS = 6
MIN_PERIODS = 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest Lyndon word that starts there.

    Suffixes are grouped by their first symbol, and groups are taken from the highest down.  The
    nearest earlier suffix of a lower group is continued by the group's word, once for each
    suffix that leads to it, and moves to a new group right above its own.
    """
    n = len(symbols)
    ordered = np.argsort(symbols, kind="stable")
    values = symbols[ordered]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], values[1:] != values[:-1]]), np.arange(n), 0)) if n else ordered
    group = np.empty(n, np.int64)  # a group is named by the place of its lowest suffix
    group[ordered] = first
    place = np.empty(n, np.int64)
    place[ordered] = np.arange(n)
    size = np.bincount(first, minlength=n).tolist()
    suffixes, group, place = ordered.tolist(), group.tolist(), place.tolist()
    length, before = [1] * n, [-1] * n

    end = n
    while end:
        last = suffixes[end - 1]
        here, word = group[last], length[last]
        if here == end - 1:  # a group of one, by far the most common
            left = last - 1
            while left >= 0 and group[left] >= here:
                left = before[left]
            before[last] = left
            continued = [left] if left >= 0 else []
        else:
            continued = []
            for at in sorted(suffixes[here:end]):
                left = at - 1
                while left >= 0 and group[left] >= here:
                    left = before[left]
                before[at] = left
                if left >= 0:
                    continued.append(left)
        end = here
        if len(continued) > 1 and len(set(continued)) < len(continued):
            times = Counter(continued)
            rounds = [(t, [at for at in times if times[at] == t]) for t in sorted(set(times.values()), reverse=True)]
        else:
            rounds = [(1, continued)]
        for times, members in rounds:  # those continued most often are the highest
            moved = set()
            for at in members:
                old = group[at]
                size[old] -= 1
                top = old + size[old]
                own = place[at]
                if own != top:
                    other = suffixes[top]
                    suffixes[own], place[other] = other, own
                    suffixes[top], place[at] = at, top
                length[at] += times * word
                moved.add(old)
            for old in moved:
                new = old + size[old]
                top = new
                while top < end and group[suffixes[top]] == old:
                    group[suffixes[top]] = new
                    top += 1
                size[new] = top - new
    return np.array(length, np.int64)


def _names(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for all stretches of 1, 2, 4 ... symbols up to ``longest``, equal for equal stretches."""
    names = [pd.factorize(symbols)[0].astype(np.int64)]
    width = 1
    while 2 * width <= longest:
        last = names[-1]
        names.append(pd.factorize(last[:-width] * (last.max() + 1) + last[width:])[0].astype(np.int64))
        width *= 2
    return names


def _agreeing(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from positions ``a < b`` on (``step`` 1), or before them (``step`` -1)."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(names) - 1, -1, -1):
        # A longest stretch may fit several times; each shorter one fits once after that.
        open_ = np.arange(len(a))
        while len(open_):
            left, right = (x[open_] + step * total[open_] - (0 if step > 0 else 1 << k) for x in (a, b))
            inside = (left >= 0) & (right < len(names[k]))
            same = np.zeros(len(open_), bool)
            same[inside] = names[k][left[inside]] == names[k][right[inside]]
            open_ = open_[same]
            total[open_] += 1 << k
            if k < len(names) - 1:
                break
    return total


def runs_of(symbols: np.ndarray, longest: int, min_words: int, min_periods: float) -> np.ndarray:
    """``start, length, period`` of every run of ``symbols``, in this order; none is longer than ``longest``."""
    names, found = _names(symbols, longest), []
    for ordered in (symbols, -symbols):
        start = np.arange(len(symbols))
        period = lyndon_lengths(ordered)
        inside = start + period < len(symbols)
        start, period = start[inside], period[inside]
        grows = symbols[start] == symbols[start + period]
        grows[1:] |= symbols[start[1:] - 1] == symbols[start[1:] + period[1:] - 1]
        start, period = start[grows], period[grows]
        right = _agreeing(names, start, start + period, 1)
        left = _agreeing(names, start, start + period, -1)
        found.append(np.stack([start - left, left + right + period, period], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_periods * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeated_parts(symbols: np.ndarray, text: np.ndarray, min_words: int, min_periods: float) -> tuple[np.ndarray, np.ndarray]:
    """Parts of texts that may hold runs: first positions and sizes.

    Any stretch of ``size`` words in a run is equal to the one a period later or earlier, as a run is long enough
    for one of them to lie in it.  So a run stands in a part covered by such stretches, and two equal ones in
    it are no further apart than a period.  Equal hashes of different stretches only let more parts through.
    """
    size = min(max(min_words, ceil(min_periods * q)) - 2 * q + 1 for q in range(1, min_words + 1))
    count = len(symbols) - size + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = text[:count].astype(np.uint64)
    for k in range(size):
        hashes = (hashes ^ symbols[k:k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    short = (hashes >> np.uint64(42)).astype(np.int64)
    maybe = np.flatnonzero((np.bincount(short) > 1)[short] & (text[:count] == text[size - 1:]))
    maybe = maybe[pd.Series(hashes[maybe]).duplicated(keep=False).to_numpy()]
    if not len(maybe):
        return maybe, maybe
    opens = np.flatnonzero(np.concatenate([[True], (maybe[1:] > maybe[:-1] + size) | (text[maybe[1:]] > text[maybe[:-1]])]))
    starts, ends = maybe[opens], maybe[np.append(opens[1:], len(maybe)) - 1] + size
    part = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(maybe))))
    order = np.lexsort((maybe, hashes[maybe]))
    one, next_ = order[:-1], order[1:]
    near = (hashes[maybe[one]] == hashes[maybe[next_]]) & (part[one] == part[next_])
    near &= min_periods * (maybe[next_] - maybe[one]) <= (ends - starts)[part[one]]
    kept = np.unique(part[one[near]])
    return starts[kept], (ends - starts)[kept]


def _kept(lists: pa.ListArray, words: pa.Array, keep: np.ndarray) -> pa.ListArray:
    """The lists over ``words`` with only the words to keep."""
    ends = np.concatenate([[0], np.cumsum(keep)])
    return pa.ListArray.from_arrays(pa.array(ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()], pa.int32()), words.filter(pa.array(keep)))


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: float = MIN_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``, repeated rows included.

    ``docs`` holds ``doc_id, text``; words are parted by ASCII white space and numbered from 0.  A run is
    a longest stretch of words with a smallest period, ``min_words`` or more words and ``min_periods`` (2 at
    least) or more periods long; ``runs`` lists start, length and period by start, then period.  ``collapsed`` is the
    text with the first period of every run only, its words joined by single spaces.
    Null and empty texts have no words and no runs.
    """
    if min_periods < 2:
        raise ValueError("a run spans two periods at least")
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            split = pc.ascii_split_whitespace(part.column("text"))
            words = split.flatten()
            lists = _kept(split, words, pc.binary_length(words).to_numpy() > 0)  # white space at the edges gives empty words
            words, ends = lists.flatten(), lists.offsets.to_numpy()
            text = np.repeat(np.arange(len(lists)), np.diff(ends))
            symbols = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            starts, sizes = repeated_parts(symbols, text, min_words, min_periods)
            runs, keep = np.zeros((0, 3), np.int64), np.ones(len(words), bool)
            if len(starts):
                # Every part has symbols of its own and ends with one that stands nowhere else, so no run leaves it.
                piece = np.repeat(np.arange(len(starts)), sizes + 1)
                last = np.cumsum(sizes + 1) - 1
                at = np.arange(len(piece)) + np.repeat(starts - last + sizes, sizes + 1)
                own = symbols[np.minimum(at, len(symbols) - 1)]
                own[last] = symbols.max() + 1
                runs = runs_of(piece * (symbols.max() + 2) + own, int(sizes.max()), min_words, min_periods)
                runs[:, 0] = at[runs[:, 0]]
                drops = np.zeros(len(words) + 1, np.int64)
                np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
                np.add.at(drops, runs[:, 0] + runs[:, 1], -1)
                keep = np.cumsum(drops[:-1]) == 0
            owner = text[runs[:, 0]]
            firsts = np.searchsorted(owner, np.arange(len(lists) + 1))
            listed = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - ends[owner], runs[:, 1], runs[:, 2])], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), listed),
                 pc.binary_join(_kept(lists, words, keep), " ")], ["doc_id", "n_words", "runs", "collapsed"])

    rows = texts(docs)
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
                                 "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")

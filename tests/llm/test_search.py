"""Ranked search, benchmark passages and repeating words against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np

from candlewick.llm import corpus, decontamination, ranked_search, word_runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    split = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, words = len(split), sum(c.total() for _, c in split)
    holding = Counter(t for _, c in split for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in holding.items()}
    for item, text in items:
        scores = []
        for doc, counts in split:
            norm = 100 - 50 + 50 * counts.total() * total // words
            score = sum(weight[t] * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in set(terms(text)) if counts[t])
            scores += [(-score, doc)] if score else []
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


def test_search_ranks_like_scoring_every_pair(spark, documents, monkeypatch):
    rng = random.Random(3)
    words = [f"W{k}" for k in range(60)] + ["é", "über"]
    some = lambda most: ", ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(1, most)))
    docs = [(k, some(40)) for k in range(700)] + [(k, "w3 w40 w41") for k in range(700, 900)] + [(901, None), (902, ""), (903, "-- !"), (904, "w1 " * 5000)]
    items = [(k, some(12)) for k in range(20)] + [(20, "w40 W41"), (21, None), (22, "?"), (23, "unknown")]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, rank int")
    want = list(ranked(docs, items, 7))
    for limit in (1 << 20, 900):  # all items at once, and in several parts
        monkeypatch.setattr(ranked_search, "ITEM_BYTES", limit)
        got = ranked_search.search(documents(docs).repartition(5), table, k=7)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want


def test_search_finds_nothing_in_empty_tables(spark, documents):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranked_search.search(documents([]), items).count() == 0
    assert ranked_search.search(documents([(1, "word")]), items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.search(documents([(1, "x word"), (1, "x word")]), items).select("item_id", "rank", "doc_id").collect()] \
        == [("a", 1, 1), ("a", 2, 1)]


def test_benchmark_passages_are_found_at_their_place(spark, documents, monkeypatch):
    rng = random.Random(4)
    words = ["a", "b", "C", "é1"]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", " -", "\n"]) for _ in range(n))
    docs = [(k, some(rng.randint(0, 60))) for k in range(150)] + [(200, None), (201, ""), (202, "one two"), (202, "one two")]
    items = [(k, some(rng.randint(0, 9))) for k in range(12)] + [(3, "one  TWO!"), (13, None), (14, "..."), (15, "two"), (15, "two")]
    table = spark.createDataFrame([(i, t, True) for i, t in items], "item_id bigint, text string, n_hit boolean")
    for limit in (1 << 20, 300):
        monkeypatch.setattr(decontamination, "ITEM_BYTES", limit)
        rows = decontamination.find_items(documents(docs), table, window=5).collect()
        assert len(rows) == len(docs)
        for r in rows:
            text = dict(docs)[r.doc_id] or ""
            own, hit, found = terms(text), set(), set()
            for item, t in items:
                w = terms(t)
                for window in (w[k:k + 5] for k in range(max(1, len(w) - 4))) if w else ():
                    at = [k for k in range(len(own) - len(window) + 1) if own[k:k + len(window)] == window]
                    hit |= {k + j for k in at for j in range(len(window))}
                    found |= {item} if at else set()
            assert (r.n_words, r.n_hit, sorted(r.items)) == (len(own), len(hit), sorted(found))
            assert len(r.items) == len(found) and sum(len(terms(text[s.start:s.end])) for s in r.spans) == len(hit)


def brute_runs(words, min_words, min_periods):
    found, n = [], len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, min_periods * period, 2 * period) and not any(
                    all(words[start + k] == words[start + k + p] for k in range(length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period(documents):
    rng = random.Random(5)
    docs = [(1000, None), (1001, ""), (1002, " \n"), (1003, "x " * 3000), (1004, "\x1ca   b\x0b")]
    for k in range(300):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 12))] + rng.choices("abcdefgh", k=rng.randint(0, 6)) * rng.randint(1, 7)
        docs.append((k, "  ".join(words + rng.choices("ab", k=3)) + rng.choice(["", "\n"])))
    for min_words, min_periods in ((6, 4), (2, 2), (5, 2.5)):
        for r in word_runs.find_runs(documents(docs), min_words, min_periods).collect():
            if r.doc_id == 1003:
                assert [tuple(x) for x in r.runs] == [(0, 3000, 1)] and r.collapsed == "x"
                continue
            words = re.findall(r"[^\x20\x09-\x0D]+", dict(docs)[r.doc_id] or "")
            runs = brute_runs(words, min_words, min_periods)
            assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    rng = random.Random(6)
    for _ in range(300):
        text = [rng.randint(0, 3) for _ in range(rng.randint(1, 25))]
        want = [next((k for k in range(i + 1, len(text)) if text[k:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert word_runs.lyndon_lengths(np.array(text)).tolist() == want


def test_items_are_cut_into_parts_that_hold_each_once(spark):
    rows = [(k % 40, f"text {k}") for k in range(80)] + [(1, "text 1"), (None, "x"), (2, None)]
    parts = list(corpus.blocks(spark.createDataFrame(rows, "i int, t string"), "i", "t", 300))
    assert len(parts) > 2 and sum(p.num_rows for p in parts) == 81

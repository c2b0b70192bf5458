"""Exact copies, near copies and repeated passages against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import exact_dedup, repeated_passages, simhash
from candlewick.llm.components import components
from candlewick.llm.corpus import join_groups


@pytest.mark.parametrize("digest", [exact_dedup.sha256, F.length])
def test_the_largest_id_stays_even_where_digests_collide(documents, digest):
    rows = [(1, "ab"), (2, "ab"), (2, "ab"), (3, "cd"), (4, None), (5, ""), (None, "ab"), (6, "AB")]
    got = exact_dedup.deduplicate(documents(rows), digest).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in got) == [
        (0, 2, 4), (1, 2, 4), (2, 2, 4), (2, 2, 4), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 6, 1)]
    assert sorted(r.keep_id for r in got if r.kept) == [2, 3, 5, 6]


def test_state_goes_on_with_what_arrives_later(spark, documents, tmp_path):
    for rows in ([(1, "a"), (2, "b")], [(3, "a")]):
        exact_dedup.land_digests(documents(rows), f"{tmp_path}/landed")
        exact_dedup.update_state(spark, f"{tmp_path}/landed", f"{tmp_path}/state")
    state = exact_dedup.read_state(spark, f"{tmp_path}/state").select("kept.doc_id", "group_size").collect()
    assert sorted(map(tuple, state)) == [(2, 1), (3, 2)]


def test_kept_rows_keep_their_columns(documents):
    docs = documents([(1, "a"), (2, "a"), (3, None)])
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert exact_dedup.distinct_documents(documents([])).count() == 0


def test_links_join_all_fingerprints_within_reach(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):  # a chain of fingerprints, each up to five bits from the last
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    near = defaultdict(set)
    for a in values:
        near[a] = {b for b in values if (a ^ b).bit_count() <= 4}
    want = set()
    for start in values:
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        if len(seen) > 1:
            want.add(frozenset(map(signed, seen)))
    got = defaultdict(set)
    links = simhash.link(spark.createDataFrame([(signed(v),) for v in values], "fingerprint bigint"))
    for r in components(links).collect():
        got[r.root].add(r.node)
    assert set(map(frozenset, got.values())) == want


def test_cells_split_into_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 3)
    values = [1 << k for k in range(20)]  # all within two bits of each other
    links = simhash.link(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    assert {r.root for r in components(links).collect()} == {1} and components(links).count() == 20


@pytest.mark.parametrize("spare", [2, 3, 5])
def test_finer_grids_find_the_same_groups(spark, spare):
    rng = random.Random(spare)
    values = {rng.getrandbits(63) for _ in range(40)}
    near = {v: v ^ sum(1 << k for k in rng.sample(range(63), 4)) for v in values}
    links = simhash.link(spark.createDataFrame([(v,) for v in [*near, *near.values()]], "fingerprint bigint"), spare=spare)
    assert {frozenset((r.a, r.b)) for r in links.collect()} == {frozenset(pair) for pair in near.items()}
    assert [simhash.spare_groups(n) for n in (0, 1 << 26, 1 << 30, 1 << 50)] == [2, 3, 4, 5]


def test_count_distance_is_a_lower_bound():
    values = np.random.default_rng(5).integers(0, 1 << 63, 300).astype(np.uint64)
    codes = simhash.count_codes(values)
    counts = np.array([[bin(int(v) >> k & 3).count("1") for k in range(0, 64, 2)] for v in values])
    manhattan = np.abs(counts[:, None] - counts).sum(axis=2)
    assert (np.bitwise_count(codes[:, None] ^ codes) == manhattan).all()
    assert (manhattan <= np.bitwise_count(values[:, None] ^ values)).all()


def test_near_copies_share_the_least_id(documents, prose):
    text = prose(1, 400)
    rows = [(4, text), (2, text + " end"), (9, prose(2, 400)), (7, None), (8, " \n"), (2, text + " end")]
    docs = documents(rows)
    got = {r.doc_id: r.first for r in simhash.label(docs.select("doc_id", "text"), F.col("doc_id")).collect()}
    assert got == {4: 2, 2: 2, 9: 9, 7: 7, 8: 7}
    assert sorted(r.doc_id for r in simhash.first_of_each_group(docs).collect()) == [2, 7, 9]


def _covered(rows):
    """Word positions that lie in a run of 50 words which another document holds too."""
    holders, out = defaultdict(set), defaultdict(set)
    runs = [(i, k, tuple(w[k:k + 50])) for i, t in rows for w in [(t or "").split()] for k in range(len(w) - 49)]
    for i, _, run in runs:
        holders[run].add(i)
    for i, k, run in runs:
        if len(holders[run]) > 1:
            out[i] |= set(range(k, k + 50))
    return out


def test_passages_equal_brute_force(spark, documents, prose):
    rng = random.Random(7)
    shared = [prose(k, n).split() for k, n in enumerate((49, 50, 51, 75, 300))]
    rows = [(0, None), (1, ""), (2, "a " * 3000), (3, "a " * 60), (3, prose(90, 80)), (3, prose(90, 80))]
    for i in range(10, 60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(shared)
            start = rng.randrange(len(passage))
            parts += [prose(f"{i}y{rng.random()}", rng.randint(0, 40)), " ".join(passage[start // 4:])]
        rows.append((i, " ".join(parts)))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # suffixes of one opening come in several batches
    try:
        got = defaultdict(set)
        for r in repeated_passages.repeated_passages(documents(rows)).collect():
            assert r.other_id != r.doc_id
            got[r.doc_id] |= set(range(r.start_word, r.end_word))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == _covered(rows)


def test_minimisers_are_kept_in_every_long_enough_run():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    at, _ = repeated_passages.minimisers(hashes, np.array([2000, 10, 2990]))
    for start in range(0, 1950):
        assert ((at >= start) & (at < start + repeated_passages.WINDOW)).any()


def test_groups_of_every_size_are_joined_once(spark):
    rows = spark.range(3000).select("id", F.greatest(F.col("id") - 1000, F.lit(0)).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    joined = join_groups(rows, groups, "key", "n")
    assert joined.columns == ["key", "id", "n", "first"]
    got = {r.id: (r.key, r.n, r.first) for r in joined.collect()}
    assert joined.count() == len(got) == 3000
    assert all(got[i] == ((0, 1001, 0) if i <= 1000 else (i - 1000, 1, i)) for i in range(3000))
    assert join_groups(rows.limit(0), groups.limit(0), "key", "n").isEmpty()

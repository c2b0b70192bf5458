"""Near-duplicate detection with SimHash fingerprints.

Two fingerprints within ``r`` bits of each other have bit counts per segment that are
at most ``r`` apart in Manhattan distance.  The segments are dealt into groups; since
``r`` units can touch only ``r`` groups, near fingerprints agree on the counts of all
others.  Every choice of untouched groups spans a grid over the count vectors.  Fingerprints
in the same cell of a grid whose counts are within ``r`` are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.corpus import keep_located, located, stored, text_slices
from candlewick.session import ship_package

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
#: Fewest groups of segments beyond ``MAX_BITS``: more of them make finer cells and more grids.
SPARE_GROUPS = 2
#: Fingerprints from which on one more spare group is used; each further one takes 16 times as many.
FINER_FROM = 1 << 26
#: Fingerprints of one cell that are compared in one piece; fuller cells are split into pairs of parts.
CELL_ROWS = 20_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: One bit for each two-bit segment.
_SEGMENTS = 0x5555555555555555


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, 0 if it has no word."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    count = len(words) - size + 1
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:count].tolist(), ends[size - 1:].tolist())),
                         np.uint64, count)
    ones = np.zeros(64, np.int64)
    for k in range(0, count, 65_536):
        some = hashes[k:k + 65_536]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text") -> DataFrame:
    """``docs`` without its text and with ``fingerprint``, a signed 64-bit integer; a null text counts as empty."""
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in (text_col, "fingerprint")]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            values = np.array([simhash(t or "", shingle_words) for t in part.column(text_col).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(values.view(np.int64))],
                                             [*names, "fingerprint"])

    kept = docs.select(*names, text_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text_col)
    return kept.mapInArrow(mark, f"{schema}, fingerprint bigint")


def count_codes(values: np.ndarray) -> np.ndarray:
    """Bit counts of all segments in unary, so that differing bits of two codes add up to their Manhattan distance."""
    low, high = values & np.uint64(_SEGMENTS), (values >> np.uint64(1)) & np.uint64(_SEGMENTS)
    return (low | high) | ((low & high) << np.uint64(1))


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values within ``max_bits`` of each other, one fewer than a component's values.

    The Manhattan distance of the bit counts, never above the number of differing bits, is looked at first.
    """
    rest, found = np.unique(values), []
    if len(rest) <= 64 and np.count_nonzero(np.bitwise_count(rest[:, None] ^ rest) <= max_bits) == len(rest):
        return found
    codes, queue = count_codes(rest), []
    while len(rest):
        if not queue:
            queue, rest, codes = [(rest[0], codes[0])], rest[1:], codes[1:]
        value, code = queue.pop()
        near = np.flatnonzero(np.bitwise_count(codes ^ code) <= max_bits)
        near = near[np.bitwise_count(rest[near] ^ value) <= max_bits]
        if len(near):
            found += [(value, other) for other in rest[near]]
            queue += zip(rest[near], codes[near])
            rest, codes = np.delete(rest, near), np.delete(codes, near)
    return found


def spare_groups(count: int) -> int:
    """Groups of segments that near fingerprints must agree on, more of them for more fingerprints.

    Cells then hold about as many fingerprints at any size; the links found are the same.
    """
    spare = SPARE_GROUPS
    while count >= FINER_FROM << (4 * (spare - SPARE_GROUPS)) and spare < SPARE_GROUPS + 3:
        spare += 1
    return spare


def cells(fingerprint: Column, max_bits: int, spare: int = SPARE_GROUPS) -> Column:
    """The cell of a fingerprint in every grid, as hashes of the grid's number and the counts on its segments."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    one, both = (x.bitwiseAND(F.lit(_SEGMENTS)) for x in (fingerprint.bitwiseXOR(upper), fingerprint.bitwiseAND(upper)))
    counts = one.bitwiseOR(F.shiftleft(both, 1))  # 0, 1 or 2 in each segment's own two bits
    groups = max_bits + spare
    masks = [sum(3 << (2 * k) for k in range(32) if k % groups in chosen)
             for chosen in combinations(range(groups), spare)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(m).cast("bigint"))) for k, m in enumerate(signed)))


def link(values: DataFrame, max_bits: int = MAX_BITS, spare: int = SPARE_GROUPS) -> DataFrame:
    """``a, b``: enough links between the distinct ``fingerprint`` of ``values`` to connect all near ones."""
    ship_package(values.sparkSession)
    placed = values.select("fingerprint", F.explode(cells(F.col("fingerprint"), max_bits, spare)).alias("cell"))
    full = placed.groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Part i of a cell meets part j in piece (i, j), i <= j; a cell of one part is a single piece.
    pieces = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(k, own) * F.col("parts") + F.greatest(k, own))
    dealt = (placed.join(full.select("cell", parts.alias("parts")), "cell")
             .select("fingerprint", "cell", F.explode(pieces).alias("piece"))
             .repartition("cell", "piece").sortWithinPartitions("cell", "piece"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            cell, piece = (batch.column(c).to_numpy() for c in ("cell", "piece"))
            value = batch.column("fingerprint").to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero((cell[1:] != cell[:-1]) | (piece[1:] != piece[:-1])) + 1).tolist(), len(cell)]
            links: list[tuple[int, int]] = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if (cell[start], piece[start]) != last:
                    if held:
                        links += forest(np.concatenate(held), max_bits)
                    last, held = (cell[start], piece[start]), []
                held.append(value[start:end])
            yield _links(links)
        if held:
            yield _links(forest(np.concatenate(held), max_bits))

    return dealt.mapInArrow(compare, "a bigint, b bigint").distinct()


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(links, np.uint64).view(np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def label(docs: DataFrame, order: Column, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` and ``first``: the least ``order`` in its group of near copies.

    Two documents are in one group if a chain of fingerprints, each within ``max_bits`` of
    the next, joins them.  Texts without a word have fingerprint 0 like any other value.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min(order).alias("low"))
    roots = components(stored(link(values, max_bits, spare_groups(marked.count())), "links")).withColumnRenamed("node", "fingerprint")
    rooted = stored(values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    first = rooted.groupBy("root").agg(F.min("low").alias("first"))
    return marked.join(rooted.join(first, "root").select("fingerprint", "first"), "fingerprint")


def hexadecimal(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies in ``docs``, a table read from files: that with the least id."""
    rows = docs.select("doc_id", "text", *located())
    own = F.struct("doc_id", "file", "row")
    return keep_located(docs, label(rows, own, shingle_words, max_bits).filter(F.col("first") == own))

"""Encoding, decoding and packing against the public tokenizer libraries."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from candlewick.llm import byte_bpe, sequence_packing

TEXTS = [None, "", " ", "a", "Hello  world's\n\n end ", "aaaaaaaaaaaaa", "naïve café — 12345 \x1c\u00a0x", "<|endoftext|> İSTANBUL Σας", "a <|endoftext|> b",
         "日本語のテキスト " * 50, "the cat " * 6000, "x" * 5000]


def test_encoding_equals_the_library_and_decodes_to_the_same_bytes(spark, documents, tokenizers_dir):
    import tiktoken

    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*enumerate(TEXTS), (3, TEXTS[3])]
    docs = documents(rows)
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect()
    assert sorted(got, key=str) == sorted(byte_bpe.encode_documents(docs, decoded=True).collect(), key=str)
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_packing_places_every_token_once_without_gaps(spark, documents, tokenizers_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    docs = documents(enumerate(TEXTS))
    placed = sequence_packing.pack_documents(docs, capacity=64).collect()
    apart = sequence_packing.pack(sequence_packing.cut_documents(docs, capacity=64), 64)
    piece = ["doc_id", "piece", "start", "length", "token_ids"]
    assert sorted(r[:5] for r in placed) == sorted(map(tuple, apart.select(piece).collect()))
    digests = sequence_packing.pack_documents(docs, capacity=64, digests=True).select("doc_id", "piece", "ids_crc32").collect()
    assert sorted(map(tuple, digests)) == sorted((r.doc_id, r.piece, zlib.crc32(r.token_ids)) for r in placed)
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in placed:
        ids[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        whole = [t for _, piece in sorted(ids[k].items()) for t in piece]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 64


def test_leftovers_of_several_partitions_are_merged(spark):
    pieces = spark.range(600).select(F.lit(1).alias("doc_id"), F.lit(10).cast("bigint").alias("length")).repartition(6)
    assert sequence_packing.pack(pieces, 4000).agg(F.count_distinct("sequence_id")).first()[0] == 2


def test_items_that_fit_nowhere_together_end_the_rounds_and_empty_tables_pack_to_nothing(spark):
    pieces = spark.range(50).select("id", F.lit(60).cast("bigint").alias("length")).repartition(5)
    assert sequence_packing.pack(pieces, 100).agg(F.count_distinct("sequence_id")).first()[0] == 50
    assert sequence_packing.pack(pieces.limit(0), 100).count() == 0


def test_latin_words_are_split_and_encoded_like_all_others(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = byte_bpe.Encoder(f.read())
    rng = random.Random(7)
    letters = [*map(chr, range(256)), *" \n'std"] * 2 + ["\u0101", "\u2028", "9"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        assert byte_bpe.split_words(text) == byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text)
    words = ["".join(rng.choices("abtheing é", k=rng.randint(1, 14))) for _ in range(2000)]
    assert encoder.short.encode([w.encode() for w in words]) == encoder.replay(words)

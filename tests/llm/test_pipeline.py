"""The whole corpus pipeline on a few documents."""

import os

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, documents, prose, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    good = lambda seed, count=60: "the cat and the dog are in the house with " + prose(seed, count)
    long = " and the ".join(prose(2, 400).split())  # enough stop words for prose
    # The address is made up for the test.
    rows = [(1, good(1)), (2, good(1)), (3, long), (4, long + " end"), (5, "## $$ " * 60), (6, good(3) + " mail a.b@mail.example.com"),
            (7, None), (8, ""), (9, good(4))]
    documents(rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept - {3, 4} == {2, 6, 9} and len(kept & {3, 4}) == 1
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    masked = next(library.decode(np.frombuffer(r.token_ids, "<u4").tolist()) for r in packed if r.doc_id == 6)
    assert "email" in masked and "example" not in masked


def test_an_empty_table_packs_to_nothing(spark, documents, tmp_path):
    documents([]).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

import os

import pytest

from candlewick.llm.corpus import stored


@pytest.fixture
def documents(spark):
    """Make a documents table on disk from (doc_id, text) rows, with columns whose names clash with results."""

    def make(rows):
        full = [(i, t, None, "src", None if t is None else len(t), "x", True, -1) for i, t in rows]
        return stored(spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                                  "fingerprint string, kept boolean, row bigint"), "documents")

    return make


@pytest.fixture
def prose():
    """Distinct made-up words, so that no two stretches of them are alike."""

    def make(seed, count):
        return " ".join(f"w{seed}x{k}" for k in range(count))

    return make


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]

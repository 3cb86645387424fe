"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Sample document texts, keyed by document id."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    """Reference tokenizer from the ``tokenizers`` library for the BPE vocabulary with end-of-word suffixes."""
    return Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))

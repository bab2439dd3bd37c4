"""Fixtures for the corpus tests."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from rillwork.llm.corpus import read_corpus_table
from rillwork.llm.vocabulary import DEFAULT_RANK_FILE, PRE_TOKEN_PATTERN, Vocabulary
from tests.support import collect_tuples


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(
        collect_tuples(read_corpus_table(spark, sample_dir).select("doc_id", "text"))
    )


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that converts text to token IDs with tiktoken."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

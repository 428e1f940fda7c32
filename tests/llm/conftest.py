"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from kinrank.llm import batches, queries, text
from kinrank.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that maps a whole text to token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large_corpus(as_if_large, monkeypatch):
    """Disable broadcast joins, salt every hot key, and split each batch of texts into many chunks."""
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(text, "MAX_BROADCAST_KEYS", -1)

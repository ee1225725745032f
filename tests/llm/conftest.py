"""Reference tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rostermill.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer():
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}", False
        )
    return Tokenizer.from_file(str(Path(tokenizer_dir, DEFAULT_TOKENIZER)))


@pytest.fixture(scope="session")
def encode(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

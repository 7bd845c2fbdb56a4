from __future__ import annotations

import pytest
import tokenizers

from rowtide.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="package")
def byte_level_file() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="package")
def library_ids(byte_level_file):
    """Return a function that encodes text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = tokenizers.Tokenizer.from_file(byte_level_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

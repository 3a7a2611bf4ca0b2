"""Tokenizer fixtures for the corpus tests. Each returns a (wrapped, raw) tokenizer pair."""

import pytest
from tokenizers import Tokenizer

from chattermap.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from chattermap.llm.tokenizing import SharedTokenizer, tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizers(spark) -> tuple[SharedTokenizer, Tokenizer]:
    path = tokenizer_path(BYTE_TOKENIZER)
    return SharedTokenizer(spark, path), Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def word_tokenizers(spark) -> tuple[SharedTokenizer, Tokenizer]:
    path = tokenizer_path(WORD_TOKENIZER)
    return SharedTokenizer(spark, path), Tokenizer.from_file(path)

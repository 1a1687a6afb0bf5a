import pytest
from tokenizers import Tokenizer

from outlay.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

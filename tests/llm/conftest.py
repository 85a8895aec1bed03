import pytest
from tokenizers import Tokenizer

from lakeferry.llm.queries import TOKENIZER_FILENAME
from lakeferry.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that gets the token IDs of a full text directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

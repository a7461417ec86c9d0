import pytest
from tokenizers import Tokenizer

from wattloom.llm.queries import TOKENIZER
from wattloom.llm.tokenizer import Encoding, resolve_tokenizer_path


@pytest.fixture(scope="session")
def encoding():
    return Encoding.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def plain_ids(encoding):
    """Return a reference encoder that runs `tokenizers` on the full text and appends the EOS id."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]

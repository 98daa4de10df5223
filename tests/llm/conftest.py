import os

import pytest
from tokenizers import Tokenizer

from snapmart.llm.queries import word_tokeniser


@pytest.fixture(scope="session")
def tokeniser():
    return word_tokeniser()


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenises a full text directly with the tokenizers library."""
    reference_tokeniser = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: [
        *reference_tokeniser.encode(text or "", add_special_tokens=False).ids,
        1,
    ]

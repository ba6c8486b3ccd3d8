import os

import pytest

from tillbook.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

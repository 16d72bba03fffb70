import os

import pytest
from tokenizers import Tokenizer

from erario.llm.recipe import TOKENIZER_FILE


@pytest.fixture
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run the test once with broadcast joins and once with salted shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("everything_is_large")

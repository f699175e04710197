import pytest
from tokenizers import Tokenizer

from heatrun.llm.encoding import resolve_tokenizer_path
from heatrun.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def vocabulary():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

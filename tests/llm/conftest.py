import os

import pytest
from tokenizers import Tokenizer

from platecount.llm.tokens import SubwordTokenizer, default_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_vocabulary_path()


@pytest.fixture(scope="session")
def subwords(spark, vocabulary) -> SubwordTokenizer:
    return SubwordTokenizer(spark, vocabulary)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Reference encoder that returns a full text's token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def small_batches(setting) -> None:
    """Force groups and partitions to span multiple Arrow batches, as they do on large tables."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

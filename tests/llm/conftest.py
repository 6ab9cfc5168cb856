import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortwatch.llm.queries import TOKENIZER_FILE
from cohortwatch.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that encodes a full text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def given_texts(small_data):
    """Return the small dataset's texts, keyed and ordered by ``doc_id``."""
    table = pq.read_table(os.path.join(small_data, "documents.parquet")).sort_by(
        "doc_id"
    )
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

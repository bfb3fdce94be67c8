import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from idmend.llm.queries import END_ID, VOCABULARY_FILE, load_default_encoder
from idmend.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def encoder():
    return load_default_encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly on the full text and appends `END_ID`."""
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]

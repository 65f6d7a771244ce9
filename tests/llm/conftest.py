import duckdb
import pytest

from creditroll.llm.queries import load_byte_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_byte_tokenizer()


@pytest.fixture(scope="session")
def run_sql(tiny):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny.folder}/documents.parquet").create_view(
            "documents"
        )
        yield lambda statement: connection.sql(statement).fetchall()

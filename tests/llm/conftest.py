import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tables(sf001) -> str:
    return sf001


@pytest.fixture(scope="session")
def documents(tables) -> list[dict]:
    return pq.read_table(f"{tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source) rows, with columns named like the operators' own."""

    def make(rows):
        rows = [(*r, "a")[:3] for r in rows]
        return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, source string, component_id string, n_lines int, range int")

    return make

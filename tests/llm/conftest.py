"""Sample corpus fixture for the reference implementations of the operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(archive: str) -> list[dict]:
    rows = pq.read_table(f"{archive}/documents.parquet").to_pylist()
    return sorted(rows, key=lambda row: row["doc_id"])

"""Shared corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import collect_tuples


@pytest.fixture(scope="session")
def corpus(sample) -> list[tuple[int, str]]:
    """The sample documents as (doc_id, text) tuples."""
    return collect_tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])

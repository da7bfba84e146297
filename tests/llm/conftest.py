"""Shared document fixtures for the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents as dictionaries."""
    return pq.read_table(Path(sample_dir, "documents.parquet")).to_pylist()


@pytest.fixture(scope="session")
def odd_documents(table):
    return table(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(table):
    return table([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def texts(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda values: table(list(enumerate(values)), "doc_id bigint, text string")

"""Fixtures for the provided test corpus."""

import os

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus():
    """Return the path to the dataset with about 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    """Return the path to the dataset with about 10,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def corpus_documents(corpus):
    """Load the ``corpus`` documents into pandas, indexed and sorted by ``doc_id``."""
    return (
        pd.read_parquet(f"{corpus}/documents.parquet").set_index("doc_id").sort_index()
    )

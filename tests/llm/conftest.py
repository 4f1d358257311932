"""Fixtures for the corpus tests."""

import pytest

from tillroll.llm import pii
from tillroll.llm.queries import read


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    return read(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return dict(sample_documents.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def span_model(spark):
    return pii.default_model(spark)

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_document_rows


@pytest.fixture(scope="session")
def rows():
    """Return a small corpus of valid documents followed by the edge cases."""
    return generate_document_rows(60) + EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])

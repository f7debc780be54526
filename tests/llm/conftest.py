import pytest

from tablewright.sources.tables import create_small_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import table


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return table(sample_dir, "documents")


@pytest.fixture(scope="session")
def odd_rows(sample_docs):
    """Sample documents plus edge-case texts, nulls in every column, duplicate rows and duplicate IDs."""
    rows = [tuple(vars(doc).values()) for doc in sample_docs[:60]]
    rows += [
        (1000 + i, text, "en", "odd", text and len(text) or 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], "same id but a text of its own", "en", "src1", 29),
    ]
    return rows + [
        (None, "a text without an id", "en", None, None),
        (-5, rows[2][1], None, None, 0),
        (None,) * 5,
    ]


@pytest.fixture
def odd_docs(spark, odd_rows, as_if_large):
    return create_small_df(spark, odd_rows, DOCUMENTS_SCHEMA)


@pytest.fixture
def no_docs(spark):
    return create_small_df(spark, [], DOCUMENTS_SCHEMA)

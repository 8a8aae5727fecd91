"""Shared corpus and vocabulary fixtures for the corpus operator tests."""

import pytest

from tabloom.llm import queries
from tabloom.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import create_documents_df, make_edge_case_documents


@pytest.fixture(scope="session", params=["odd", "empty"])
def rows(request):
    return make_edge_case_documents() if request.param == "odd" else []


@pytest.fixture(scope="session")
def docs(spark, rows):
    return create_documents_df(spark, rows)


@pytest.fixture(
    scope="session", params=[queries.PACKING_VOCABULARY, queries.ENCODING_VOCABULARY]
)
def vocabulary(request):
    return get_tokenizer_path(request.param)

"""Small corpus fixtures shared across the operator tests."""

import os

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

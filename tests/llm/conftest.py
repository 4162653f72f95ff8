"""Fixtures for the vocabulary files under ``TOKENIZER_DIR`` and small edge-case document tables."""

import pytest

from outlay.llm import queries
from outlay.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return vocabulary_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return vocabulary_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def sample(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture
def awkward(spark):
    return make_documents_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def in_tiny_batches(configure):
    """Use many small partitions and Arrow batches so that groups cross the boundaries of both."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

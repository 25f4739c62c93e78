"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from residuum.llm.jobs import BYTE_RANKS
from residuum.llm.subwords import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import NO_BROADCASTS, settings


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Null, empty, unusual and very long texts, a duplicate row, a duplicate id and a null id."""
    return documents(spark, EDGE_CASE_ROWS).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    """An empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def ranks_path() -> str:
    """Path to the byte-level BPE vocabulary."""
    return vocabulary_path(BYTE_RANKS)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast size thresholds so every join uses its salted shuffle path."""
    monkeypatch.setattr("residuum.llm.documents.SMALL_FINDINGS_BYTES", -1)
    monkeypatch.setattr("residuum.operators.joins.SMALL_LOOKUP_BYTES", -1)
    with settings(spark, NO_BROADCASTS):
        yield

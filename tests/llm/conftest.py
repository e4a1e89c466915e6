"""Fixtures for the corpus operator tests."""

import pytest

from platerank.llm import tables
from platerank.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture
def too_large_to_broadcast(monkeypatch, as_on_a_cluster):
    """Force the non-broadcast code path for every stored table."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)

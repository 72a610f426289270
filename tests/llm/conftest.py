"""Shared fixtures for the corpus tests."""

import pytest

from skillmarket.llm import joins


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the join strategy used when intermediate results and filters are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", -1)

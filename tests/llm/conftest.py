import pytest

from ratingflow.llm import corpus, ordering


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths by disabling broadcasts and single-task sorts."""
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(ordering, "SMALL_TABLE_ROWS", -1)
    monkeypatch.setattr(ordering, "MAX_RANGES", 5)

import pytest

from foldsmith.operators import grouping, ordering


@pytest.fixture
def large_plans(spark, monkeypatch):
    """Force large-table query plans on small inputs: shuffle joins, salted joins and sliced windows."""
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 10)

"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing, since a single task would hide misrouted rows."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

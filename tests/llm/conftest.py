import pytest

from ratehouse.operators import joins


@pytest.fixture
def nothing_is_broadcast(monkeypatch, configure):
    """Disable broadcast joins, so that every join is planned as if both sides were large."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

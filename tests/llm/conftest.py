"""Spark configuration fixtures for the corpus operator tests."""

import pytest

from voltfare.operators.joins import BROADCAST_SETTING


@pytest.fixture
def without_broadcasts(set_conf) -> None:
    """Disable broadcast joins so that every join uses the same strategy as on a large corpus."""
    set_conf(BROADCAST_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "3")

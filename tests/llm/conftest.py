"""Spark session fixtures for the corpus operator tests."""

import pytest

from shopledger.llm.steps import BROADCAST_BYTES_SETTING
from shopledger.operators.skew import HOT_KEY_THRESHOLD_SETTING

# Simulate a large corpus: disable broadcast joins and lower the hot key threshold.
_LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    HOT_KEY_THRESHOLD_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="session")
def session(spark):
    """Return a factory for isolated Spark sessions, so that test cases can run concurrently."""

    def create_session(as_if_huge=False):
        new_session = spark.newSession()
        for name, value in {
            "spark.sql.shuffle.partitions": "3",
            **(_LARGE_SCALE_SETTINGS if as_if_huge else {}),
        }.items():
            new_session.conf.set(name, value)
        return new_session

    return create_session

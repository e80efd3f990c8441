import pytest

from basketlake.llm.staging import BROADCAST_LIMIT_SETTING


@pytest.fixture(autouse=True)
def few_partitions(configured):
    """Reduce shuffle partitions: each one starts a Python task, and that overhead dominates on small tables."""
    configured({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def without_broadcasts(spark, configured):
    """Disable broadcast joins to simulate a corpus where every join input is too large to broadcast."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)

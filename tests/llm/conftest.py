import pytest

from spendloom.operators.skew import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that exercises large-table code paths on small inputs.

    It uses small Arrow batches, no automatic broadcast joins and a low hot-key threshold.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session

import os
from pathlib import Path

import pytest

from spendloom import build_session
from spendloom.operators.skew import HOT_KEY_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_inputs


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def skewed_spark(spark):
    """Return a non-UTC session that uses large-table query plans on small inputs.

    The hot-key threshold is lowered and automatic broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))

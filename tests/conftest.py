import os
from pathlib import Path

import pytest

from creditroll.plans.sizing import ROWS_PER_TASK_SETTING
from creditroll.session import create_session
from tests.brute_force import Tables
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that forces large-scale plans on tiny tables: no auto-broadcast and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "20")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def tiny():
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample():
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return Tables(
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))

import logging
import os

import pytest

from caseloom.session import build_session
from tests import awkward_tables
from tests.support import CLUSTER_LIKE_CONF, add_rows, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Return the path of a dataset with enough cases to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_tables.TABLES.items():
        add_rows(data_dir, table_name, rows[::-2])
        add_rows(data_dir, table_name, rows[-2::-2])
    return str(data_dir)


@pytest.fixture
def reported(caplog):
    """Return a function that reads the counts from the most recently logged job report."""
    caplog.set_level(logging.INFO, "caseloom")
    return lambda: [
        record.counts for record in caplog.records if hasattr(record, "counts")
    ][-1]

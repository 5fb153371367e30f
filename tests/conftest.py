import os

import pytest

from ratingflow.session import build_session
from tests.odd_rows import edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    session = build_session(
        "ratingflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Path to a dataset of about 16,000 realistic ratings, enough to test model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

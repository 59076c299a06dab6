import os
import tempfile
import time

import pytest

from tillwise.session import local_session

# Timestamps collected from Spark come back as naive local times; read them as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("tillwise-tests", scratch=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def out_dir(spark):
    return tempfile.mkdtemp(prefix="out-", dir="/tmp")

import os
import tempfile

import pytest

from ledgerlens.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", app="ledgerlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_tables():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables():
    return f"{DATA_DIR}/odd"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)

import os
import tempfile

import pytest

from tablewright.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tablewright-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="tablewright-test-")

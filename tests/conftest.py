import os
import tempfile

import pytest

from tolvane.session import local_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tolvane-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="tolvane-test-")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")

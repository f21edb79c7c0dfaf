import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from drillyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app="drillyard-tests", checkpoint_dir=tempfile.mkdtemp(prefix="run-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return f"{data_dir}/sf0.001"

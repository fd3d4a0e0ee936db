import os
import tempfile

import pytest

from tidepool.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tidepool-tests", {"spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tidepool-tests-")
        s.conf.set("spark.checkpoint.dir", folder)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp(tmp_path):
    return str(tmp_path)

import os
import tempfile

import pytest

from roadmart.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", 8, app="roadmart-tests", conf={"spark.driver.memory": "8g"})
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadmart-test-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")

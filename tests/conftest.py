import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from moodstream.session import build_session
    scratch = tempfile.mkdtemp(prefix="moodstream-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")

import os
import tempfile

import pytest

from marquee.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="marquee-tests", shuffle_partitions=4, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")

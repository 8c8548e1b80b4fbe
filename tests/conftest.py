import os
import tempfile

import pytest

from cohortspark.session import build_session


def data_dir() -> str:
    # The folder holding the catalog copies (sf0.001, sf0.01, sf0.1, odd).
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")

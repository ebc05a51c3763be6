import os
import tempfile

import pytest

from mashtun.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mashtun-test-")
    session = local_session(
        cores=4,
        shuffle_partitions=4,
        **{"spark.checkpoint.dir": f"{scratch}/shared", "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="mashtun-case-")

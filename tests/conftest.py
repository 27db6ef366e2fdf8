import os
import tempfile

import pytest
from churnlens.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnlens-test-")
    session = local_session(
        cores=8, shuffle_partitions=8, app="churnlens-tests",
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.churnlens.workDir": os.path.join(scratch, "work"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="churnlens-run-")

import os
import tempfile

import pytest

from fleetwire.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetwire-tests-")
    session = build_session(
        "local[*]",
        shuffle_partitions=8,
        **{"spark.checkpoint.dir": f"{scratch}/work", "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")

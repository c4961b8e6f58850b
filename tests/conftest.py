import os
import tempfile

import pytest

from streamlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local temporary folder stands in for the
    # cluster's shared checkpoint storage.
    ckpt = tempfile.mkdtemp(prefix="streamlens-ckpt-")
    session = build_session("local[4]", "streamlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": ckpt,
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")

from __future__ import annotations

import os
import tempfile

import pytest

from cartcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartcast-tests-")
    session = build_session(master="local[4]", app_name="cartcast-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="cartcast-out-")

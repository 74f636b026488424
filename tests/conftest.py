"""Shared fixtures."""

import os
from contextlib import contextmanager

import pytest

from zonecast.session import build_session
from zonecast.sources.files import HadoopFiles


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that interrupts a job after it writes its files but before it commits them."""

    def failing_rename(*_):
        raise InterruptedError("stopped for the test")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(HadoopFiles, "rename", failing_rename)
            yield

    return inject_commit_failure

"""Shared fixtures: one local Spark session and the folders of the scaled test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cardledger-tests-")
    session = local_session(cores=4, checkpoint_dir=os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")

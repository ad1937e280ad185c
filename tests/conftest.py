"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from pathlib import Path

import pytest

from pricewatch.runtime.session import settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import NO_BROADCAST, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def restored_log_level():
    """Restore the library's log level, since CLI commands change it and would affect log capture in later tests."""
    logger = logging.getLogger("pricewatch")
    level = logger.level
    yield
    logger.setLevel(level)


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample tables and the synthetic edge-case tables."""
    return request.getfixturevalue(request.param)

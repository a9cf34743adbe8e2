"""Common fixtures: a session-scoped SparkSession, a per-test lake and shared recorded datasets."""

import pytest

from tests.feeds import write_edge_case_recording
from tests.support import create_local_session, get_test_data_dir
from vesselflow.session import session_settings
from vesselflow.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_recording(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that even tiny shuffles exercise cross-partition logic."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield

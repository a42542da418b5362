"""Fixtures shared by all tests."""

import pytest

from quadrel.operators import joins
from quadrel.session import LOCAL_JAVA_OPTIONS, get_local_session
from tests.support.data import get_sample_data_dir, write_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with partition coalescing disabled, one retry per task, and a time zone that observes DST."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.extraJavaOptions": f"{LOCAL_JAVA_OPTIONS} -Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.log.level": "OFF",
    }
    return get_local_session(cores=4, memory="6g", settings=settings)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def given():
    """Return the sample data directory."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory, given):
    """Return a directory of the sample tables with nulls, infinities and edge-case strings injected."""
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), given)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "rough", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, dirty and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["given", "rough"])
def filled_dir(request):
    """Parametrize a test over the non-empty data directories."""
    return request.getfixturevalue(request.param)

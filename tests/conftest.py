from contextlib import contextmanager
from unittest.mock import patch

import pytest

from riskloom.session import start_session
from tests import awkward_tables
from tests.support import get_sample_folder, spark_settings


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = start_session(conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Disable broadcast joins and partition coalescing so small tables are planned like large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    with spark_settings(spark, conf):
        yield


@pytest.fixture
def failing_marker():
    """Return a context manager that injects and expects a failure between write and commit."""

    @contextmanager
    def expect_commit_failure():
        marker_patch = patch(
            "riskloom.sources.delivery_store.create_marker", side_effect=OSError("halt")
        )
        with marker_patch, pytest.raises(Exception, match="halt"):
            yield

    return expect_commit_failure


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    tables = {name: table.slice(0, 0) for name, table in awkward_tables.build().items()}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)

import os
import uuid

import pytest

from farelane.operators.joins import BROADCAST_SETTING
from farelane.session import build_session
from tests import awkward
from tests.builders import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "farelane tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Checksum files would double the already slow small writes on a local disk.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def contrary_spark(spark):
    """Return a session in a non-UTC time zone with ANSI mode and broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session.conf.set(BROADCAST_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **awkward.build_datasets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table():
    """Return a unique table name for each test."""
    return f"trips_{uuid.uuid4().hex}"


@pytest.fixture
def folder(tmp_path):
    """Return a function that builds a temporary directory path without creating the directory."""
    return lambda name: str(tmp_path / name)

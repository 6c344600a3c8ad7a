"""Shared SparkSession and data directory fixtures."""

import os

import pytest

from closebell.session import build_session
from closebell.sources.schemas import SCHEMAS
from tests.awkward_data import make_edge_case_tables
from tests.rows import write_landed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession with a non-UTC time zone to catch results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Skip checksum files, which would double the number of small files the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # The tests run many small plans once each, so the JVM's optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, which are large enough to exercise every job."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_landed_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write an empty table for every schema and return their directory."""
    return write_landed_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_shared_folder(monkeypatch) -> None:
    """As on a cluster without ``spark.checkpoint.dir``, a job can write only to the output folder that it is given."""

    def fail_on_access(spark) -> str:
        raise AssertionError("The job has asked for the shared folder")

    monkeypatch.setattr("closebell.session.shared_folder", fail_on_access)


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")

"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from keelwatch.session import get_or_create_session
from keelwatch.sources.file_store import FileStore

pytest.register_assert_rewrite("tests.helpers")

_JVM_OPTIONS = (
    # Tests run many small plans once each, so the optimising JIT compiler never pays off.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition within the sample data, exposing any time zone conversion.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables, with automatic broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def store(spark, tmp_path) -> FileStore:
    return FileStore(spark, str(tmp_path / "state"))

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples

# Hadoop spawns a subprocess for every file and directory it creates on the local filesystem.
JVM_LAUNCH_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_LAUNCH_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(test_data, odd_tables, empty_tables) -> dict[str, str]:
    """Return the archived, edge-case and empty data directories used to test queries."""
    return {
        "archived": str(test_data / "sf0.001"),
        "odd": odd_tables,
        "empty": empty_tables,
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

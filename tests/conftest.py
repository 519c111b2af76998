"""Shared fixtures for the Spark session and raw table directories."""

import os
from pathlib import Path

import pytest

from ledgermart.session import build_session
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Short jobs run faster without the JVM's optimising compiler.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session("ledgermart tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def without_outside_settings(monkeypatch):
    """Unset LEDGERMART_* variables to isolate tests from a developer's warehouse and exports."""
    for name in [name for name in os.environ if name.startswith("LEDGERMART_")]:
        monkeypatch.delenv(name)


def require_raw_tables(scale_factor: str) -> str:
    """Return the raw table directory for a scale factor, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return require_raw_tables("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return require_raw_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))

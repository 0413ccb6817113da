"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from epipanel.session import get_session
from tests import datasets
from tests.support import write_sources

# On small test datasets, the optimizing JIT compiler costs more time than it saves.
QUICK_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "epipanel tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_JVM,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def worked(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), datasets.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})

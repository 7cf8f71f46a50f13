"""Shared fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from fleetsentry.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to catch timezone-dependent results."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("fleetsentry tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory containing the datasets for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the directory of the medium-sized dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_data_dir(request, data_root):
    """Parametrize over the medium-sized dataset and a variant with many nulls and duplicates."""
    dataset_dir = data_root / request.param
    if not dataset_dir.exists():
        pytest.skip(f"There is no folder {dataset_dir}.")
    return str(dataset_dir)

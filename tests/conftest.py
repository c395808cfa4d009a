from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This time zone skips an hour for DST on 30 March 2025, within the date range of the readings.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def ordinary(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tiny, tmp_path_factory) -> str:
    """The tiny dataset with skewed keys, duplicate timestamps, nulls, infinities and edge-case strings."""
    return datasets.copy_with_dirty_data(tiny, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def blank(tiny, tmp_path_factory) -> str:
    """The tiny dataset with every optional column except `well_id` set to null."""
    return datasets.copy_with_nulls(tiny, tmp_path_factory.mktemp("blank"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write_source(tmp_path_factory.mktemp("empty"))

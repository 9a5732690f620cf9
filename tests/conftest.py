"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import SESSION_SETTINGS
from playmart.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import write_data_folder

_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with daylight saving, to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL options for one test."""
    previous_values = []

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            previous_values.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, str(value))

    yield set_options
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)


def _get_test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_folder():
    return _get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_folder():
    return _get_test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return _get_test_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def loadable_folder(tmp_path_factory):
    """Write an edge-case dataset whose log and song files pass validation."""
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("loadable"), 7, damaged_delivery=False
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def any_folder(request):
    return request.getfixturevalue(f"{request.param}_folder")

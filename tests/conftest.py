"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tacitrec.runtime import limits
from tests import datasets
from tests.support import settings

# Low enough that a few hundred rows exercise the code paths for hot keys and very large models.
TINY_LIMITS = {
    limits.HOT_KEY_ROWS.setting: 20,
    limits.BLOCK_VALUES.setting: 60,
    limits.LIST_LENGTH.setting: 8,
    limits.TASK_ROWS.setting: 100,
    limits.BLOCK_VISITS.setting: 15,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark):
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("odd"), datasets.edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in datasets.edge_case_tables().items()
    }
    return datasets.write(tmp_path_factory.mktemp("empty"), tables)

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from spendmatch.session import build_session
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, so full JIT optimisation and detailed explain plans are not worth the overhead.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(medium_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the medium dataset with extra nulls, duplicate rows and hot keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(medium_data, data_dir)
    return str(data_dir)

import os
from collections.abc import Callable, Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from wheeltrack import build_session
from wheeltrack.operators.graphs import TILE_EDGES_SETTING
from wheeltrack.operators.sequences import MIN_SLICE_ROWS_SETTING

# Force the large-scale code paths on small data: sliced keys, tiled graphs, file splits and
# shuffle joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: 8,
    TILE_EDGES_SETTING: 40,
    "spark.sql.files.maxPartitionBytes": 16_384,
    "spark.sql.files.openCostInBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Each example runs a Spark job, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config values for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def spark_as_if_huge(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))

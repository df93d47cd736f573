import pytest

from starcast.session import build_session, session_settings
from starcast.sources.dataset import Dataset
from tests.datasets import (
    write_edge_case_dataset,
    write_minimal_dataset,
    write_predictable_dataset,
)
from tests.support import NO_BROADCAST_CONF, get_sample_dir

_TEST_SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Prevent old query plans from being evicted asynchronously while a test lists the new ones.
    "spark.appStateStore.asyncTracking.enable": "false",
    # Use a large UTC offset to expose results that depend on the time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("starcast-tests", _TEST_SESSION_SETTINGS)


@pytest.fixture
def scale_out(spark):
    """Disable broadcasting so that operators use their query plans for large inputs."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small", "scale-out"])
def either_plan(request, spark):
    """Run a test once with the small-input query plans and once with the large-input plans."""
    with session_settings(
        spark, NO_BROADCAST_CONF if request.param == "scale-out" else {}
    ):
        yield


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    return Dataset(spark, write_edge_case_dataset(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def bare(spark, tmp_path_factory) -> Dataset:
    return Dataset(spark, write_minimal_dataset(tmp_path_factory.mktemp("bare")))


@pytest.fixture(scope="session")
def predictable(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        spark, write_predictable_dataset(tmp_path_factory.mktemp("predictable"))
    )


@pytest.fixture(scope="session")
def sample(spark) -> Dataset:
    return Dataset(spark, get_sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def large_sample(spark) -> Dataset:
    """Sample tables with enough ratings to measure a model's accuracy."""
    return Dataset(spark, get_sample_dir("sf0.01"))

import os
import threading
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketmill.session import build_session
from marketmill.sources.tables import Lake
from marketmill.warehouse.models import Warehouse
from tests import marketplaces
from tests.random_marketplace import RandomMarketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Some tests deliberately drop shuffle output more often than the default stage retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with DST gaps at midnight to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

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


@pytest.fixture
def failing_executor(spark, configure) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    Failures back off exponentially so that jobs eventually finish even on a slow machine.
    """
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "4k",
        }
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """The folder of generated tables at a scale, such as `sample_dir("sf0.01")`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of generated tables")
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory) -> str:
    return marketplaces.write(
        tmp_path_factory.mktemp("tidy"), marketplaces.CLEAN_TABLES
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    """Write the small generated tables with extra rows covering every edge case in the business rules."""
    return marketplaces.write(
        tmp_path_factory.mktemp("awkward"),
        marketplaces.EDGE_CASE_TABLES,
        on_top_of=sample_dir("sf0.001"),
    )


@pytest.fixture(scope="session")
def random_dir(tmp_path_factory) -> str:
    return RandomMarketplace(17).write(tmp_path_factory.mktemp("random"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return marketplaces.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tidy(spark, tidy_dir) -> Warehouse:
    return Warehouse.over(spark, tidy_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))

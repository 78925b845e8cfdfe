"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from leadsieve.session import create_session
from tests import made_up


def sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The next two settings reduce the fixed overhead of small queries.
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so run in a non-UTC zone with daylight saving time.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Force large-table code paths on small inputs by preventing broadcasts and shuffle partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "64b")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(spark: SparkSession) -> dict[str, pa.Table]:
    return made_up.generate_dirty_export()


@pytest.fixture(scope="session")
def dirty_folder(
    dirty_tables: dict[str, pa.Table], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return made_up.write_export(tmp_path_factory.mktemp("dirty"), dirty_tables)


@pytest.fixture(scope="session")
def empty_folder(
    dirty_tables: dict[str, pa.Table], tmp_path_factory: pytest.TempPathFactory
) -> str:
    empty_tables = {name: table.slice(0, 0) for name, table in dirty_tables.items()}
    return made_up.write_export(tmp_path_factory.mktemp("empty"), empty_tables, files=1)


@pytest.fixture
def fused_fields(
    spark: SparkSession, configure: Callable[[str, str], None]
) -> Callable[[], int]:
    """Unset the whole-stage codegen field limit for one test and return a getter for its effective value."""
    conf_key = "spark.sql.codegen.maxFields"
    configure(conf_key, spark.conf.get(conf_key))
    spark.conf.unset(conf_key)
    return lambda: int(spark.conf.get(conf_key))

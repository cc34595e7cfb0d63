"""Shared fixtures: the Spark session, the sample tables and small test warehouses."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stridebook import Warehouse, build_session
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import INPUT_TABLES, LARGE_TABLE_SETTINGS, write_input_file, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session that retries tasks once, as on a cluster. Its time zone has DST, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a warehouse directory populated with edge cases, nulls and duplicates."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_TABLES.items():
        write_input_file(folder, name, rows)
    return folder


@pytest.fixture
def warehouse_of(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse in `tmp_path` from the given rows; other input tables are empty."""

    def build_warehouse(**tables: list[dict]) -> Warehouse:
        for name in {*INPUT_TABLES, *tables}:
            write_input_file(tmp_path, name, tables.get(name, []))
        return Warehouse(spark, str(tmp_path))

    return build_warehouse


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: no automatic broadcasts, and no shuffle coalesced into a single partition."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield

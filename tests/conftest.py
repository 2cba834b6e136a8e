"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from carbonpanel.session import open_session
from carbonpanel.storage.files import unique_name
from carbonpanel.storage.warehouse import RAW, Warehouse
from tests import builders

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Use a non-UTC zone, since results must not depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session that uses all cores and retries failed tasks once."""
    session = open_session("local[*,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Provide a function that returns the sample data directory for a scale factor."""
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}"
    )


@pytest.fixture
def frame(spark) -> Callable[[str, list[dict]], DataFrame]:
    """Provide a function that builds a DataFrame from rows using a landed table's schema."""
    return lambda table_name, rows: spark.createDataFrame(
        builders.as_arrow(table_name, rows)
    )


@pytest.fixture
def land(spark, tmp_path) -> Callable[..., str]:
    """Provide a function that writes rows to a new landing directory. Omitted tables are empty."""
    return lambda **rows_by_table: builders.write_landed_tables(
        tmp_path / unique_name("landed"), rows_by_table
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), suffix=unique_name("_test"))


@pytest.fixture
def load_raw(warehouse, frame) -> Callable[..., None]:
    """Provide a function that overwrites the warehouse's raw tables with the given rows."""

    def load_tables(**rows_by_table: list[dict]) -> None:
        for table_name, rows in rows_by_table.items():
            warehouse.table(RAW, table_name).replace(frame(table_name, rows))

    return load_tables


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides Spark config values for the duration of a test."""
    original_conf: dict[str, str | None] = {}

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
def eager_skew_splitting(setting) -> None:
    """Disable auto-broadcast and lower AQE skew thresholds so small joins behave like large ones.

    Forced skew join optimization stays off, matching Spark's default.
    """
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)

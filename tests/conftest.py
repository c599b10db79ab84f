"""Shared fixtures: a Spark session, test datasets, an empty warehouse and crash injection."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marquee.session import build_session
from marquee.sources.table import StoredTable
from marquee.sources.warehouse import Warehouse
from tests.rows import SimulatedCrash, write_data_folder
from tests.troublesome import load_recent_sample_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Start a local session with four threads, one task retry and a JVM tuned for short jobs."""
    settings = {
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
        ),
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(small_folder: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"),
        **load_recent_sample_with_edge_cases(small_folder),
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_blocks(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE partition coalescing so that small inputs still span multiple tasks."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stopped_before() -> Callable[[StoredTable], AbstractContextManager]:
    """Inject and expect a crash between writing a table's new files and publishing them."""

    @contextmanager
    def crash_before_publish(target_table: StoredTable) -> Iterator[None]:
        original_publish = StoredTable._publish

        def publish_or_crash(table: StoredTable, version: object) -> None:
            if table.path == target_table.path:
                raise SimulatedCrash(f"stopped before {table.path}")
            original_publish(table, version)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "_publish", publish_or_crash)
            with pytest.raises(Exception, match="stopped before"):
                yield

    return crash_before_publish

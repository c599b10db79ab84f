"""Spark session setup and tuning for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast size estimates must account for rows being several times larger than in Parquet.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Jobs and micro-batches repeat the same stages, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARQUET_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 200_000

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 8


def build_session(
    cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the `spark-submit` master, or in local mode if `cores` is given."""
    conf = dict(SETTINGS)
    if cores:
        conf |= {
            "spark.master": f"local[{cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        }
    conf |= overrides or {}
    return SparkSession.builder.appName("marquee").config(map=conf).getOrCreate()


def size_shuffles(spark: SparkSession, parquet_bytes: int) -> None:
    """Scale the initial shuffle partition count up to the input size, unless already configured.

    Adaptive query execution coalesces small partitions, but never adds any to an aggregation.
    """
    num_partitions = min(parquet_bytes // _PARQUET_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    is_unset = spark.conf.get(INITIAL_PARTITIONS, None) is None
    if is_unset and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS, num_partitions)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Use one file listing task per core instead of one per path, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_PARALLELISM_KEY, max(cores, _MIN_LISTING_TASKS))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to use idle cores, and wait for all their results."""
    with ThreadPoolExecutor() as pool:
        # Spark passes query settings to tasks via thread-local properties; each step needs a copy.
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]

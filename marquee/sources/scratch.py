"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Location(spark, root).folder_until_exit(
            "marquee"
        )
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the current `short_lived_scratch` block or the application."""
    return f"{_block_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not accumulate it."""
    with Location(spark, _get_application_folder(spark)).temporary_folder(
        "block"
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage. It also gives the planner accurate size statistics, so a later
    join broadcasts the result if it is small and shuffles it otherwise.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "rows"), codec)


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a DataFrame operator to materialize its result and delete its other scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        path = scratch_path(df.sparkSession, "rows")
        with short_lived_scratch(df.sparkSession):
            return _write_and_read_back(operator(df, *args, **kwargs), path)

    return wrapper


def _write_and_read_back(
    df: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)

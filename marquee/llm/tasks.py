"""Running this package's Python code in Spark tasks, on Arrow data of bounded size.

The functions passed in return their result as a sequence of columns in the order of the schema.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.arrays import slices_by_weight
from marquee.sources.files import Location
from marquee.sources.scratch import get_checkpoint_folder

Columns = Sequence[np.ndarray | pa.Array | list]

BLOCK_BYTES = 2 * 2**20
# Each row counts for so many bytes besides its texts, which bounds the rows of a block too.
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()


def map_tasks(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call `function` once in each task, with all blocks of the task's rows."""
    target = _prepare_arrow_execution(rows.sparkSession, schema)

    def run(batches):
        _use_system_memory_pool()
        for columns in function(_iter_blocks(batches, block_bytes)):
            yield _batch(columns, target)

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_blocks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call `function` on each block of about `block_bytes`. No block is empty."""

    def each(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(function, blocks)

    each.__name__ = function.__name__
    return map_tasks(rows, each, schema, block_bytes)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call `function` on the rows of each key. The caller must have bounded the groups' size."""
    target = _prepare_arrow_execution(rows.sparkSession, schema)

    def run(group):
        _use_system_memory_pool()
        return pa.Table.from_batches([_batch(function(group), target)])

    run.__name__ = function.__name__
    return rows.groupBy(*key).applyInArrow(run, schema)


def rows_to_columns(rows: Sequence[Sequence], width: int) -> Columns:
    """Rows as columns."""
    return [list(column) for column in zip(*rows)] if rows else [[]] * width


def _use_system_memory_pool() -> None:
    """Let Arrow reuse the memory that NumPy frees, instead of holding a pool of its own."""
    pa.set_memory_pool(pa.system_memory_pool())


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for part in slices_by_weight(sizes, block_bytes):
            yield batch[part]


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def convert(values: object, kind: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    arrays = [
        convert(values, kind)
        for values, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
    wide = spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    return to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=wide)


def _ship_package(spark: SparkSession) -> None:
    """Send the library to the executors once, unless it came with `--py-files` as an archive."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context.applicationId in _shipped_app_ids or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = Location(spark, get_checkpoint_folder(spark)).folder_until_exit("code")
    target = Location(spark, f"{folder}/{package.name}.zip")
    target.publish(content.getvalue())
    context.addPyFile(target.uri())
    _shipped_app_ids.add(context.applicationId)

"""Batch and streaming I/O for landing folders of Parquet or JSON Lines files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.sources.scratch import scratch_path

# The JSON writer would otherwise truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# By default, a file stream skips files more than a week older than the newest it has seen.
_FILE_DISCOVERY_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "100000d"}

# Maximum files per micro-batch when file sizes are unknown, however large the backlog.
FILES_PER_BATCH = 2000

# Byte budget per micro-batch for files known to be small, and the listing overhead per file.
_SMALL_FILES_BYTES = 256 * 2**20
_ENTRY_BYTES = 2**11


def write_landing(
    df: DataFrame, folder: str, file_format: str, rows_per_file: int = 0
) -> None:
    """Append rows to a landing folder."""
    writer = df.write.format(file_format).options(**_TIMESTAMP_OPTIONS)
    writer.option("maxRecordsPerFile", rows_per_file).mode("append").save(folder)


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read all rows in a landing folder."""
    return spark.read.format(file_format).schema(schema).load(folder)


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str,
    files_per_batch: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Read a landing folder recursively as a stream, processing each file once."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **_FILE_DISCOVERY_OPTIONS, **options
    ).load(folder)


def compute_files_per_batch(
    num_files: int, num_batches: int, total_bytes: int | None = None
) -> int:
    """Return the files per batch needed for `num_batches` batches, capped to limit batch size.

    Every batch has a fixed overhead and adds folders that later batches must open. If `total_bytes`
    is given, the number of batches scales with data volume instead of file count.
    """
    max_files = FILES_PER_BATCH
    if num_files and total_bytes is not None:
        max_files = max(
            max_files, _SMALL_FILES_BYTES // (total_bytes // num_files + _ENTRY_BYTES)
        )
    return min(max(ceil(num_files / num_batches), 1), max_files)


def replay_as_stream(df: DataFrame, file_format: str, num_batches: int) -> DataFrame:
    """Replay a table as a stream of `num_batches` or more micro-batches, via a scratch folder."""
    spark = df.sparkSession
    folder = scratch_path(spark, "landing")
    write_landing(df, folder, file_format, ceil(df.count() / num_batches))
    landing_df = read_landing(spark, folder, df.schema, file_format)
    num_files = landing_df.select("_metadata.file_path").distinct().count()
    return read_landing_stream(
        spark,
        folder,
        df.schema,
        file_format,
        compute_files_per_batch(num_files, num_batches),
    )

"""Ingestion and validation of CSV revenue reports.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. These
files each have their own header, and malformed lines must be preserved verbatim, so they are read
as lines of text, which also lets Spark split a large file across tasks. A leading byte order mark
is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import parse_iso_date
from marquee.operators.columns import with_column_no_pushdown
from marquee.operators.joins import join_skewed
from marquee.operators.sieve import bloom_semi_join
from marquee.schemas import TEXT, TIMESTAMP, build_schema
from marquee.sources.files import Location
from marquee.sources.landing import FILES_PER_BATCH, read_landing_stream
from marquee.sources.scratch import materialize

# Column names expected in the CSV header.
HEADER_NAMES = ("id", "date", "title", "revenue", "theaters", "distributor")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# The leading underscore makes the file stream skip this folder.
_MANIFEST = "_manifest"


def unpack_to_landing(files_df: DataFrame, folder: str) -> int:
    """Unpack archived files (`file_name`, `landed_at`, `content`) into a landing folder.

    Not every name is a valid path, so each file is stored under a hash of its name, in one of 16
    subfolders. A manifest, written first, records the original names and arrival times. Returns
    the number of files written.
    """
    root_uri = quote(Location(files_df.sparkSession, folder).uri(), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values(), strict=True):
                subfolder = f"{path}/{name[0]}"
                fs.create_dir(subfolder)
                with fs.open_output_stream(
                    temp_path := f"{subfolder}/.{uuid4().hex}"
                ) as stream:
                    stream.write(content)
                fs.move(temp_path, f"{subfolder}/{name}")
            yield batch.select(["stored_as"])

    hashed_df = files_df.withColumn(
        "stored_as", F.concat(F.sha2("file_name", 256), F.lit(".csv"))
    )
    hashed_df.drop("content").write.mode("append").parquet(f"{folder}/{_MANIFEST}")
    contents_df = hashed_df.select("stored_as", F.col("content").cast("binary"))
    return contents_df.mapInArrow(write_files, "stored_as string").count()


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of a landing folder's files, in micro-batches for `validate_batch`."""
    text_df = read_landing_stream(
        spark, folder, build_schema(value=TEXT), "text", files_per_batch, lineSep="\n"
    )
    return text_df.select(
        F.lit(f"{folder}/{_MANIFEST}").alias("manifest"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Return each file's name and arrival time.

    Uses the manifest written by `unpack_to_landing`, falling back to file system metadata.
    """
    spark = lines_df.sparkSession
    first_row = lines_df.select("manifest").first()
    file_name = F.url_decode(
        F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    landed_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("modified").cast(TIMESTAMP)
    )
    files_df = lines_df.select("file", "modified").distinct()
    if first_row and Location(spark, first_row.manifest).exists():
        # The manifest lists every file ever unpacked; shuffle only this batch's entries.
        files_df = materialize(files_df.withColumn("stored_as", file_name))
        manifest_df = bloom_semi_join(
            spark.read.parquet(first_row.manifest), files_df, ["stored_as"]
        )
        files_df = files_df.join(manifest_df.hint("merge"), "stored_as", "left")
        file_name = F.coalesce("file_name", file_name)
        landed_at = F.coalesce("landed_at", landed_at)
    grouped_files = files_df.groupBy("file", file_name.alias("file_name"))
    return grouped_files.agg(F.max(landed_at).alias("landed_at"))


def validate_batch(batch_df: DataFrame) -> DataFrame:
    """Parse and validate each line of a `read_line_stream` batch using its file's header.

    `status` is 'malformed', 'bad_date', 'no_id' or 'ok'. Valid lines have the parsed values, while
    invalid lines have `bad_line` instead. `place` orders the lines within a file.
    """
    position = F.struct("block", F.monotonically_increasing_id().alias("row"))
    # Spark plans a task for every few input files, however small, and each would write its own file.
    num_partitions = 2 * batch_df.sparkSession.sparkContext.defaultParallelism
    lines_df = materialize(
        batch_df.coalesce(num_partitions).withColumn("place", position)
    )
    return _validate_lines(lines_df, _with_file_metadata(lines_df))


def validate_archive(files_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Validate archived files as in `validate_batch`; valid lines also include `extra_cols`."""
    files_df = files_df.withColumn("file", F.col("file_name"))
    content = F.regexp_replace("content", r"\A\uFEFF|\r\z", "")
    lines_df = files_df.select(
        "file", F.posexplode(F.split(content, r"\r?\n")).alias("place", "line")
    )
    return _validate_lines(
        lines_df.hint("rebalance"), files_df.drop("content"), extra_cols
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _validate_lines(
    lines_df: DataFrame, files_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    expected_cols = (*HEADER_NAMES, *extra_cols)
    lines_df = lines_df.filter(F.col("line") != "")
    first_lines_df = lines_df.groupBy("file").agg(
        F.min(F.struct("place", "line")).alias("header")
    )
    header_names = F.transform(_fields(F.lower("header.line")), _unquote)
    parsed_headers_df = first_lines_df.join(files_df, "file").withColumn(
        "names", header_names
    )
    header_indices_df = parsed_headers_df.select(
        *files_df.columns,
        F.col("header.place").alias("header_place"),
        F.array_size("names").alias("width"),
        *[
            (F.array_position("names", name) - 1).cast("int").alias(f"{name}_at")
            for name in expected_cols
        ],
    )
    is_header = F.col("place").eqNullSafe(F.col("header_place"))
    records_df = join_skewed(lines_df, header_indices_df, ["file"], "left").filter(
        ~is_header
    )
    value_exprs = {
        name: _unquote(F.get("fields", f"{name}_at")) for name in expected_cols
    }
    value_exprs["revenue_date"] = parse_iso_date(value_exprs.pop("date"))
    is_well_formed = F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False))
    status = (
        F.when(~is_well_formed, "malformed")
        .when(F.col("revenue_date").isNull(), "bad_date")
        .when(F.col("id").isNull(), "no_id")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        with_column_no_pushdown(records_df, "fields", _fields(F.col("line")))
        .withColumns(value_exprs)
        .withColumn("status", status)
        .select(
            "file_name",
            "landed_at",
            "place",
            "status",
            *[F.when(is_valid, F.col(name)).alias(name) for name in value_exprs],
            F.when(~is_valid, F.col("line")).alias("bad_line"),
        )
    )

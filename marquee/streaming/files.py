"""Streaming ingestion of landed CSV files. The checkpoint prevents a file from loading twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.dates import utc_now
from marquee.jobs.ingest import append_raw
from marquee.sources.csv_files import validate_batch
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse, with_load_timestamp
from marquee.streaming.revenue import stage_batch
from marquee.streaming.runner import start


def _quarantine_invalid_lines(
    lines: DataFrame, batch_id: str, warehouse: Warehouse
) -> DataFrame:
    """Quarantine invalid lines with their file name and reason, and return the valid ones."""
    validated_df = materialize(validate_batch(lines))
    is_valid = F.col("status") == "ok"
    warehouse.quarantine.append(
        with_load_timestamp(validated_df.filter(~is_valid), utc_now()), batch_id
    )
    return validated_df.filter(is_valid)


def load_files_into_raw(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid lines from `read_line_stream` to the raw table without deduplicating."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_raw(
            warehouse,
            _quarantine_invalid_lines(batch_df, batch_id, warehouse),
            utc_now(),
            batch_id,
        )

    return start(
        "files_into_raw",
        lines,
        process_batch,
        warehouse,
        ["raw_revenues", "quarantine"],
        every,
    )


def load_files_into_staging(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert valid lines from `read_line_stream` into staging, preferring the last landed file."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = _quarantine_invalid_lines(batch_df, batch_id, warehouse)
        stage_batch(
            valid_df.withColumnRenamed("landed_at", "ingestion_timestamp"),
            warehouse,
            batch_id,
        )

    output_tables = ["stage_revenue", "quarantine"]
    return start(
        "files_into_staging", lines, process_batch, warehouse, output_tables, every
    )

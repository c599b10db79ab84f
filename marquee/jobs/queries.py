"""Queries that run each batch job end to end on a data folder.

The folder is never modified. Each job writes to a scratch warehouse and reads the result back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.dates import instant
from marquee.jobs import staging, upkeep
from marquee.jobs.schema_sync import upsert_with_schema
from marquee.operators.columns import align_to_schema
from marquee.operators.keyed import latest
from marquee.plans import daily
from marquee.plans.dimensions import build_movie_dimension
from marquee.plans.enrichment import REFRESH_DAYS, classify_responses, title_list
from marquee.plans.models import Models
from marquee.plans.staging import ROW_KEY
from marquee.reports import dashboard
from marquee.sources import csv_files
from marquee.sources.inputs import DEFAULT_RUN_TIME, read_input
from marquee.sources.landing import write_landing, read_landing
from marquee.sources.scratch import materialize, scratch_path
from marquee.sources.warehouse import (
    LOAD_TIMESTAMP_COLUMN,
    Warehouse,
    with_load_timestamp,
)


def _loaded_before(cutoff: datetime) -> Column:
    return F.col("ingestion_timestamp") < instant(cutoff)


def raw_compaction_job(
    spark: SparkSession, folder: str, file_bytes: int = upkeep.TARGET_FILE_BYTES
) -> DataFrame:
    """Append raw rows per ingestion year, then compact and summarize the monthly partitions."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.raw_revenues
    raw_df = read_input(spark, folder, "raw_revenues")
    for (year,) in sorted(
        raw_df.select(F.year("ingestion_timestamp")).distinct().collect()
    ):
        year_bounds = instant(datetime.min.replace(year)), instant(
            datetime.max.replace(year)
        )
        year_df = raw_df.filter(F.col("ingestion_timestamp").between(*year_bounds))
        table.append(align_to_schema(year_df, table.schema))
    return upkeep.compact_raw(warehouse, file_bytes)


def schema_sync_load(
    spark: SparkSession, folder: str, format_change: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Load archived CSV files from before and after `currency` replaced `chart_rank`."""
    table = Warehouse.scratch(spark).table("file_revenues", schemas.REVENUE_REPORT)
    files_df = read_input(spark, folder, "landing_files")
    is_legacy = F.col("landed_at") < instant(format_change)
    for batch_id, (file_filter, extra_col) in enumerate(
        [(is_legacy, "chart_rank"), (~is_legacy, "currency")], 1
    ):
        lines_df = csv_files.validate_archive(files_df.filter(file_filter), [extra_col])
        valid_df = lines_df.filter(F.col("status") == "ok")
        batch_df = latest(
            valid_df, ROW_KEY, ["landed_at", "file_name", "place"]
        ).select(
            *schemas.REVENUE_REPORT.names, extra_col, F.lit(batch_id).alias("batch")
        )
        upsert_with_schema(materialize(batch_df), table, ROW_KEY)
    return table.read()


def stage_revenue(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    staging.rebuild_staging(
        read_input(spark, folder, "raw_revenues"), warehouse, run_time
    )
    return warehouse.stage_revenue.read().select(schemas.STAGE_REVENUE.names)


def stage_revenue_incremental(
    spark: SparkSession,
    folder: str,
    earlier_runs: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2025, 1, 1)),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally stage only new dates, and label each row with the run that wrote it."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_input(spark, folder, "raw_revenues")
    for cutoff in earlier_runs:
        staging.stage_new_days(raw_df.filter(_loaded_before(cutoff)), warehouse, cutoff)
    staging.stage_new_days(raw_df, warehouse, run_time)
    run_times = F.array(*map(instant, (*earlier_runs, run_time)))
    run_number = (
        F.array_position(run_times, F.col(LOAD_TIMESTAMP_COLUMN))
        .cast("int")
        .alias("run_number")
    )
    return warehouse.stage_revenue.read().select(
        *schemas.STAGE_REVENUE.names, run_number
    )


def staging_merge_changes(
    spark: SparkSession,
    folder: str,
    last_run: datetime = datetime(2025, 1, 1),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the raw rows loaded since `last_run` into the staging table and report each change."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_input(spark, folder, "raw_revenues")
    staging.rebuild_staging(
        raw_df.filter(_loaded_before(last_run)), warehouse, last_run
    )
    return staging.merge_into_staging(
        raw_df.filter(~_loaded_before(last_run)), warehouse, run_time
    )


def fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a new list of titles to fetch, without lookup state."""
    table = Warehouse.scratch(spark).fetch_list
    table.replace(title_list(Models(spark, folder).staged))
    return table.read()


def daily_fact(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write and return the daily fact table, partitioned by month."""
    staged_df, movies_df = Models(spark, folder, reuse=True).staged_and_movies()
    table = Warehouse.scratch(spark).daily_fact
    table.replace(
        with_load_timestamp(
            daily.daily_fact(staged_df, movies_df, by_month=True), run_time
        ),
        dealt=True,
    )
    return table.read().select(schemas.DAILY_FACT.names)


def weekly_fact(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write and return the weekly fact table, partitioned by year."""
    table = Warehouse.scratch(spark).weekly_fact
    table.replace(with_load_timestamp(Models(spark, folder).weekly, run_time))
    return table.read().select(schemas.WEEKLY_FACT.names)

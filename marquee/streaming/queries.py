"""Run each streaming job to completion by replaying input tables as micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans.models import Models
from marquee.sources import csv_files
from marquee.sources.inputs import read_input
from marquee.sources.landing import compute_files_per_batch, replay_as_stream
from marquee.sources.scratch import materialize, scratch_path
from marquee.sources.warehouse import Warehouse
from marquee.streaming import files, lookups, revenue

BATCHES = 3


def _stream_landing_lines(
    spark: SparkSession, data_dir: str, batches: int
) -> DataFrame:
    archive_df = read_input(spark, data_dir, "landing_files")
    landing_dir = scratch_path(spark, "landing")
    landed_files = csv_files.unpack_to_landing(archive_df, landing_dir)
    (total_bytes,) = archive_df.agg(F.sum(F.octet_length("content"))).first()
    return csv_files.read_line_stream(
        spark, landing_dir, compute_files_per_batch(landed_files, batches, total_bytes)
    )


def csv_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the raw and quarantine tables and return their union."""
    warehouse = Warehouse.scratch(spark)
    files.load_files_into_raw(
        _stream_landing_lines(spark, data_dir, 1), warehouse
    ).awaitTermination()
    valid_df = warehouse.raw_revenues.read().withColumn("status", F.lit("ok"))
    lines_df = valid_df.unionByName(
        warehouse.quarantine.read(), allowMissingColumns=True
    )
    return lines_df.select(
        "file_name", "status", *schemas.REVENUE_REPORT.names, "bad_line"
    )


def stream_landing_files(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the CSV files into a staging table and return it."""
    warehouse = Warehouse.scratch(spark)
    lines_df = _stream_landing_lines(spark, data_dir, batches)
    files.load_files_into_staging(lines_df, warehouse).awaitTermination()
    return warehouse.stage_revenue.read().select(schemas.STAGE_REVENUE.names)


def stream_raw_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the revenue feed without a high-water mark and return the appended reports."""
    warehouse = Warehouse.scratch(spark)
    feed_df = replay_as_stream(
        read_input(spark, data_dir, "revenue_feed"), "parquet", batches
    )
    history_df = read_input(spark, data_dir, "raw_revenues")
    revenue.ingest_continuously(feed_df, history_df, warehouse).awaitTermination()
    return warehouse.raw_revenues.read().select(schemas.REVENUE_REPORT.names)


def stream_stage_revenue(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream raw revenue into a staging table and return it."""
    warehouse = Warehouse.scratch(spark)
    raw_df = replay_as_stream(
        read_input(spark, data_dir, "raw_revenues"), "parquet", batches
    )
    revenue.keep_staging(raw_df, warehouse).awaitTermination()
    return warehouse.stage_revenue.read().select(schemas.STAGE_REVENUE.names)


def stream_distributor_totals(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream raw revenue and return the totals per distributor."""
    warehouse = Warehouse.scratch(spark)
    raw_df = replay_as_stream(
        read_input(spark, data_dir, "raw_revenues"), "parquet", batches
    )
    revenue.keep_distributor_totals(raw_df, warehouse).awaitTermination()
    return warehouse.dim_distributors.read().select(schemas.DIM_DISTRIBUTORS.names)


def stream_weekly_revenue(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream raw revenue and return the totals per movie and week."""
    warehouse = Warehouse.scratch(spark)
    raw_df = replay_as_stream(
        read_input(spark, data_dir, "raw_revenues"), "parquet", batches
    )
    movies_df = materialize(
        Models(spark, data_dir).movies.select("imdb_id", "clean_title")
    )
    revenue.maintain_movie_weeks(raw_df, movies_df, warehouse).awaitTermination()
    return warehouse.movie_weeks.read().select(schemas.MOVIE_WEEKS.names)


def stream_enrichment(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream lookup responses into the document store and return each title's lookup state."""
    warehouse = Warehouse.scratch(spark).adopt(data_dir, "movie_documents")
    responses_df = replay_as_stream(
        read_input(spark, data_dir, "lookup_responses"), "json", batches
    )
    lookups.keep_enrichment(responses_df, warehouse).awaitTermination()
    return warehouse.lookup_state.read()


def stream_lookup_health(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream lookup responses and return the hourly health metrics."""
    warehouse = Warehouse.scratch(spark)
    responses_df = replay_as_stream(
        read_input(spark, data_dir, "lookup_responses"), "json", batches
    )
    lookups.keep_lookup_health(responses_df, warehouse).awaitTermination()
    return warehouse.lookup_health.read()

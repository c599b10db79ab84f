"""Input tables, stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

INPUT_SCHEMAS = {
    "raw_revenues": schemas.RAW_REVENUES,
    "revenue_feed": schemas.REVENUE_FEED,
    "ingestion_log": schemas.INGESTION_LOG,
    "landing_files": schemas.LANDING_FILES,
    "movie_documents": schemas.MOVIE_DOCUMENTS,
    "lookup_responses": schemas.LOOKUP_RESPONSES,
    "fetch_state": schemas.FETCH_STATE,
    "api_usage_log": schemas.API_USAGE_LOG,
}

# Default run time for queries on a data folder, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 3, 20, 1)


def input_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(folder, table_name)
    )

"""Warehouse table definitions and their partitioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.functions.dates import instant, format_year_month
from marquee.schemas import LONG, TEXT, TIMESTAMP, build_schema
from marquee.session import configure_listing_parallelism, size_shuffles
from marquee.sources.files import Location
from marquee.sources.inputs import input_path
from marquee.sources.scratch import scratch_path
from marquee.sources.table import Partitioning, StoredTable

LOAD_TIMESTAMP_COLUMN = "loaded_at"

# Month partition value for rows with a null date.
UNDATED = "undated"

# These tables cannot be rebuilt from others, so they are imported when a warehouse is initialized.
STATE_TABLES = (
    "raw_revenues",
    "ingestion_log",
    "lookup_responses",
    "movie_documents",
    "fetch_state",
    "api_usage_log",
)

_LOAD_TIMESTAMP_SCHEMA = build_schema(**{LOAD_TIMESTAMP_COLUMN: TIMESTAMP})


def with_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load timestamp column, set to `run_time`."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, instant(run_time))


class MissingTableError(LookupError):
    """Raised when a table that an upstream job should have written does not exist."""


class Warehouse:
    """A set of tables under one root path, each in a folder named after the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        configure_listing_parallelism(spark)

        # Raw rows carry lineage columns with their source table or file, where known.
        raw_schema = build_schema(
            schemas.RAW_REVENUES, source_table=TEXT, file_name=TEXT
        )
        self.raw_revenues = self._monthly(
            "raw_revenues", raw_schema, "revenue_date", "revenue_date", "id"
        )
        self.ingestion_log = self.table("ingestion_log", schemas.INGESTION_LOG)
        self.quarantine = self.table(
            "quarantine", build_schema(schemas.QUARANTINE, _LOAD_TIMESTAMP_SCHEMA)
        )

        # The raw text values are kept as tie-breakers against rows that arrive later.
        staging_schema = build_schema(
            schemas.STAGE_REVENUE,
            _LOAD_TIMESTAMP_SCHEMA,
            revenue_text=TEXT,
            theaters_text=TEXT,
        )
        self.stage_revenue = self._monthly(
            "stage_revenue", staging_schema, "revenue_date", "clean_title"
        )

        run_schema = build_schema(
            schemas.ENRICHMENT_RUN,
            _LOAD_TIMESTAMP_SCHEMA,
            requested_at=TIMESTAMP,
            request_id=LONG,
            body=TEXT,
        )
        self.enrichment_run = self.table("enrichment_run", run_schema)
        self.fetch_list = self.table("fetch_list", schemas.FETCH_LIST)
        self.fetch_state = self.table("fetch_state", schemas.FETCH_STATE)
        self.lookup_responses = self.table("lookup_responses", schemas.LOOKUP_RESPONSES)
        self.lookup_ledger = self.table("lookup_ledger", schemas.LOOKUP_OUTCOMES)
        self.movie_documents = self.table("movie_documents", schemas.MOVIE_DOCUMENTS)
        self.api_usage_log = self.table("api_usage_log", schemas.API_USAGE_LOG)

        self.dim_dates = self.table(
            "dim_dates", build_schema(schemas.DIM_DATES, _LOAD_TIMESTAMP_SCHEMA)
        )
        self.dim_movies = self.table(
            "dim_movies", build_schema(schemas.DIM_MOVIES, _LOAD_TIMESTAMP_SCHEMA)
        )
        self.dim_distributors = self.table(
            "dim_distributors",
            build_schema(schemas.DIM_DISTRIBUTORS, _LOAD_TIMESTAMP_SCHEMA),
        )
        self.daily_fact = self._monthly(
            "daily_fact",
            build_schema(schemas.DAILY_FACT, _LOAD_TIMESTAMP_SCHEMA),
            "revenue_date",
            "movie_key",
        )
        self.weekly_fact = self.table(
            "weekly_fact",
            build_schema(schemas.WEEKLY_FACT, _LOAD_TIMESTAMP_SCHEMA),
            Partitioning("year", "movie_key"),
        )
        self.refresh_log = self.table(
            "refresh_log", build_schema(_LOAD_TIMESTAMP_SCHEMA, schemas.REFRESH_LOG)
        )

        self.release_months = self._monthly(
            "release_months", schemas.RELEASE_MONTHS, "first_date", "distributor"
        )
        self.movie_weeks = self._monthly(
            "movie_weeks", schemas.MOVIE_WEEKS, "week_start", "imdb_id"
        )
        self.lookup_state = self.table("lookup_state", schemas.LOOKUP_STATE)
        self.lookup_health = self.table("lookup_health", schemas.LOOKUP_HEALTH)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse scoped to the Spark application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def adopt(self, data_dir: str, *table_names: str) -> Warehouse:
        """Initialize the given state tables (default: all) from `data_dir` without copying files.

        Tables missing from `data_dir` start empty.
        """
        if not Location(self.spark, data_dir).exists():
            raise FileNotFoundError(f"there is no data folder {data_dir}")
        for name in table_names or STATE_TABLES:
            path = input_path(data_dir, name)
            if Location(self.spark, path).exists():
                getattr(self, name).create(existing_rows=path)
        size_shuffles(
            self.spark,
            Location(self.spark, input_path(data_dir, "raw_revenues")).size(),
        )
        return self

    def exists(self) -> bool:
        """Return whether the root contains a versioned table. An input data folder does not."""
        return bool(Location(self.spark, self.root).matches("*/_versions"))

    def stored(self, name: str) -> StoredTable:
        """Return the named table, raising `MissingTableError` if it has never been written."""
        table = getattr(self, name)
        if not table.exists():
            raise MissingTableError(f"{self.root} has no table {name}")
        return table

    def size_shuffles(self) -> None:
        """Scale the session's shuffle partitions to the size of the revenue staging table."""
        size_shuffles(self.spark, Location(self.spark, self.stage_revenue.path).size())

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, partitioning)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, alongside the tables it writes."""
        return f"{self.root}/_streams/{stream_name}"

    def _monthly(
        self,
        name: str,
        schema: StructType,
        date_column: str,
        clustered_by: str,
        compression_key: str | None = None,
    ) -> StoredTable:
        def derive_month() -> Column:
            return F.coalesce(format_year_month(F.col(date_column)), F.lit(UNDATED))

        partitioning = Partitioning(
            "revenue_month", clustered_by, derive_month, compression_key
        )
        return self.table(name, build_schema(schema, revenue_month=TEXT), partitioning)

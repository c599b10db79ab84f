"""Schema definitions for all input and warehouse tables.

Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
RATING = DecimalType(3, 1)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


REVENUE_REPORT = build_schema(
    id=TEXT,
    revenue_date=DATE,
    title=TEXT,
    revenue=TEXT,
    theaters=TEXT,
    distributor=TEXT,
)
REVENUE_FEED = build_schema(REVENUE_REPORT, source_table=TEXT)
RAW_REVENUES = build_schema(REVENUE_REPORT, ingestion_timestamp=TIMESTAMP)
INGESTION_LOG = build_schema(
    source_table=TEXT, last_ingested_date=TIMESTAMP, record_count=INT
)
REFRESH_LOG = build_schema(
    rows_ingested=LONG, titles_fetched=LONG, mart_writes=LONG, document_writes=LONG
)
LANDING_FILES = build_schema(file_name=TEXT, landed_at=TIMESTAMP, content=TEXT)
QUARANTINE = build_schema(
    file_name=TEXT, landed_at=TIMESTAMP, status=TEXT, bad_line=TEXT
)

MOVIE_DOCUMENTS = build_schema(imdb_id=TEXT, payload=TEXT, last_updated=DATE)
FETCH_STATE = build_schema(
    clean_title=TEXT, last_fetched_date=DATE, last_error_date=DATE
)
FETCH_LIST = build_schema(
    clean_title=TEXT, max_date=DATE, last_fetched_date=DATE, last_error_date=DATE
)
ENRICHMENT_RUN = build_schema(FETCH_LIST, action=TEXT, imdb_id=TEXT)
API_USAGE_LOG = build_schema(usage_date=DATE, request_count=LONG)
LOOKUP_REQUEST = build_schema(request_id=LONG, requested_at=TIMESTAMP, clean_title=TEXT)
LOOKUP_RESPONSES = build_schema(LOOKUP_REQUEST, http_status=INT, body=TEXT)
LOOKUP_OUTCOMES = build_schema(LOOKUP_REQUEST, outcome=TEXT, imdb_id=TEXT)

STAGE_REVENUE = build_schema(
    id=TEXT,
    revenue_date=DATE,
    original_title=TEXT,
    clean_title=TEXT,
    revenue=MONEY,
    theaters=INT,
    distributor=TEXT,
    ingestion_timestamp=TIMESTAMP,
)

DIM_DATES = build_schema(
    date_key=TEXT,
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    iso_day_of_week=INT,
    quarter=INT,
    day_of_year=INT,
    week_of_year=INT,
    week_of_year_iso=INT,
    is_weekend=BooleanType(),
    month_name=TEXT,
    day_name=TEXT,
    fiscal_year=INT,
    fiscal_quarter=INT,
)

DIM_DISTRIBUTORS = build_schema(
    distributor_key=TEXT,
    distributor=TEXT,
    total_movies=LONG,
    first_appearance_date=DATE,
    last_appearance_date=DATE,
    total_revenue=MONEY_TOTAL,
    avg_revenue_per_movie=DOUBLE,
    distributor_category=TEXT,
)

DIM_MOVIES = build_schema(
    movie_key=TEXT,
    imdb_id=TEXT,
    title=TEXT,
    clean_title=TEXT,
    year=INT,
    rated=TEXT,
    released_date=DATE,
    runtime_minutes=INT,
    director=TEXT,
    actors=TEXT,
    box_office_total=MONEY,
    imdb_rating=RATING,
    imdb_votes=INT,
    last_updated=DATE,
)

DAILY_FACT = build_schema(
    revenue_key=TEXT,
    date_key=TEXT,
    movie_key=TEXT,
    distributor_key=TEXT,
    revenue=MONEY,
    theaters=INT,
    revenue_date=DATE,
    revenue_per_theater=DOUBLE,
    day_over_day_change=DOUBLE,
    drop_percentage=DOUBLE,
    day_number=LONG,
    days_since_release=INT,
)

WEEKLY_FACT = build_schema(
    weekly_revenue_key=TEXT,
    movie_key=TEXT,
    year=INT,
    week_of_year_iso=INT,
    week_number_since_release=INT,
    weekly_revenue=MONEY_TOTAL,
    weekly_theaters=DOUBLE,
    previous_week_revenue=MONEY_TOTAL,
    revenue_change=MONEY_TOTAL,
    revenue_change_percentage=DOUBLE,
    theater_change_percentage=DOUBLE,
    revenue_per_theater=DOUBLE,
    drop_percentage=DOUBLE,
    days_in_week=LONG,
    days_in_theaters=LONG,
    week_start_date=DATE,
    week_end_date=DATE,
    first_revenue_date=DATE,
    last_revenue_date=DATE,
    released_date=DATE,
    run_stage=TEXT,
    cumulative_revenue=MONEY_TOTAL,
    performance_category=TEXT,
)

RELEASE_MONTHS = build_schema(
    distributor=TEXT,
    id=TEXT,
    first_date=DATE,
    last_date=DATE,
    revenue=MONEY_TOTAL,
    readable_days=LONG,
)

MOVIE_WEEKS = build_schema(
    imdb_id=TEXT,
    week_start=DATE,
    weekly_revenue=MONEY_TOTAL,
    avg_theaters=DOUBLE,
    days=INT,
)

LOOKUP_STATE = build_schema(
    clean_title=TEXT,
    attempts=LONG,
    last_outcome=TEXT,
    imdb_id=TEXT,
    last_fetched_date=DATE,
    last_error_date=DATE,
    error_streak=LONG,
)

LOOKUP_HEALTH = build_schema(
    hour_start=TIMESTAMP,
    requests=LONG,
    found=LONG,
    not_found=LONG,
    failed=LONG,
    quota=LONG,
    failure_rate=DOUBLE,
    first_quota_at=TIMESTAMP,
)

"""The date, distributor and movie dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import dates
from marquee.functions.classes import distributor_category
from marquee.functions.documents import parse_json_object
from marquee.functions.keys import surrogate_key
from marquee.functions.numbers import (
    coalesce_zero,
    safe_divide,
    read_decimal,
    read_int,
    total,
)
from marquee.functions.titles import movie_title
from marquee.operators.columns import with_column_no_pushdown

# The fields of a metadata document that the warehouse reads.
DOCUMENT_FIELDS = (
    "Title",
    "Year",
    "Rated",
    "Released",
    "Runtime",
    "Genre",
    "Director",
    "Actors",
    "BoxOffice",
    "imdbRating",
    "imdbVotes",
)

# The only movie dimension columns that the fact tables need.
MOVIE_JOIN_COLUMNS = ["clean_title", "movie_key", "released_date"]


def build_date_dimension(
    spark: SparkSession,
    start_date: date = dates.CALENDAR_START,
    end_date: date = dates.CALENDAR_END,
) -> DataFrame:
    """Build one row per day in the inclusive date range, with calendar and fiscal attributes."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    day = F.col("date")
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    ).select(
        surrogate_key("date").alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (F.weekday(day) + 1).alias("iso_day_of_week"),
        F.quarter(day).alias("quarter"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.weekofyear(day).alias("week_of_year_iso"),
        dates.is_weekend(day).alias("is_weekend"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "EEEE").alias("day_name"),
        dates.fiscal_year(day).alias("fiscal_year"),
        dates.fiscal_quarter(day).alias("fiscal_quarter"),
    )


def aggregate_release_totals(
    staged_df: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Aggregate revenue by distributor and release into partial totals that can be rolled up."""
    return (
        staged_df.filter(F.col("distributor").isNotNull())
        .groupBy("distributor", "id", *extra_group_cols)
        .agg(
            F.min("revenue_date").alias("first_date"),
            F.max("revenue_date").alias("last_date"),
            total("revenue").alias("revenue"),
            F.count("revenue").alias("readable_days"),
        )
    )


def distributor_totals(release_totals_df: DataFrame) -> DataFrame:
    """Roll up `aggregate_release_totals` output of any grain into the distributor dimension."""
    revenue = coalesce_zero(total("revenue"))
    return (
        release_totals_df.groupBy("distributor")
        .agg(
            F.count_distinct("id").alias("total_movies"),
            F.min("first_date").alias("first_appearance_date"),
            F.max("last_date").alias("last_appearance_date"),
            revenue.alias("total_revenue"),
            F.zeroifnull(safe_divide(revenue, F.sum("readable_days"))).alias(
                "avg_revenue_per_movie"
            ),
            distributor_category(revenue).alias("distributor_category"),
        )
        .select(surrogate_key("distributor").alias("distributor_key"), "*")
    )


def build_distributor_dimension(staged_df: DataFrame) -> DataFrame:
    """Build one row per distributor name, with lifetime totals and a size category.

    `avg_revenue_per_movie` is, despite its name, the mean revenue per daily row.
    """
    return distributor_totals(aggregate_release_totals(staged_df))


def parse_movie_fields(documents_df: DataFrame) -> DataFrame:
    """Replace the JSON `payload` with typed columns, all null if it is not a JSON object."""
    parsed_df = with_column_no_pushdown(
        documents_df, "fields", parse_json_object(F.col("payload"), DOCUMENT_FIELDS)
    )
    field = F.col("fields").getField
    return parsed_df.withColumns(
        {
            "title": field("Title"),
            "clean_title": movie_title(field("Title")),
            "year": F.when(
                field("Year").rlike(r"\A[0-9]{4}\z"), field("Year").try_cast("int")
            ),
            "rated": field("Rated"),
            "released_date": dates.read_release_date(field("Released")),
            "runtime_minutes": read_int(
                F.regexp_extract(field("Runtime"), "[0-9]+", 0)
            ),
            "genre": field("Genre"),
            "director": field("Director"),
            "actors": field("Actors"),
            "box_office_total": read_decimal(F.translate(field("BoxOffice"), "$,", "")),
            "imdb_rating": read_decimal(field("imdbRating"), schemas.RATING),
            "imdb_votes": read_int(F.translate(field("imdbVotes"), ",", "")),
        }
    ).drop("payload", "fields")


def build_movie_dimension(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one row per document with a four-digit year. A refetch changes the surrogate key.

    `extra_cols` lists additional columns to keep from `parse_movie_fields`.
    """
    return (
        parse_movie_fields(documents_df)
        .filter(F.col("year").isNotNull())
        .withColumn("movie_key", surrogate_key("imdb_id", "last_updated"))
        .select(*schemas.DIM_MOVIES.names, *extra_cols)
    )


def count_movies_per_title(
    movies_df: DataFrame, join_key: str = "clean_title"
) -> DataFrame:
    """Return `movie_count` per clean title, which is the title's join fan-out in the daily fact."""
    return (
        movies_df.filter(F.isnotnull(join_key))
        .groupBy(join_key)
        .agg(F.count("*").alias("movie_count"))
    )

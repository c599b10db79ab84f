"""Read-only queries over a data folder or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import enrichment, staging, weekly
from marquee.plans.models import Models
from marquee.sources.inputs import DEFAULT_RUN_TIME, read_input


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported title with its normalized lookup title."""
    return staging.count_title_forms(Models(spark, folder).raw)


def titles_due(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_TIME.date()
) -> DataFrame:
    """List titles with missing or stale metadata, ranked by most recent revenue date."""
    models = Models(spark, folder)
    return enrichment.get_due_titles(
        enrichment.title_list(models.staged, models.fetch_state), today
    )


def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the metadata service's responses as found, not found, quota or failed."""
    return enrichment.get_request_outcomes(
        enrichment.classify_responses(Models(spark, folder).responses)
    )


def movie_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each movie's title, rating, votes and box office."""
    models = Models(spark, folder)
    return enrichment.build_movie_history(
        models.documents, enrichment.classify_responses(models.responses)
    )


def dim_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distributor dimension."""
    return Models(spark, folder).distributors


def dim_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movie dimension."""
    return Models(spark, folder).movies


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily revenue by movie and week."""
    models = Models(spark, folder)
    return weekly.weekly_rollup(models.staged, models.movies)

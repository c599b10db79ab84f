"""Entry points for running the matching jobs on a data folder or warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.matching import identity, titles
from marquee.plans.enrichment import classify_responses
from marquee.plans.models import Models


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """List revenue titles with no matching movie, along with the likely reason."""
    models = Models(spark, folder)
    return titles.find_unmatched_titles(models.staged, models.movies)


def fuzzy_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a movie for each unmatched title that is within two edits of a movie title."""
    models = Models(spark, folder)
    return titles.find_fuzzy_matches(models.staged, models.movies)


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report titles shared by multiple movies and how much they inflate the daily fact table."""
    models = Models(spark, folder)
    return titles.find_title_collisions(models.staged, models.movies)


def resolve_title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each release to one movie by release date."""
    models = Models(spark, folder)
    return titles.assign_releases_to_movies(models.staged, models.movies)


def title_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group releases that belong to the same film."""
    models = Models(spark, folder)
    return identity.group_connected_releases(
        models.staged, models.movies, classify_responses(models.responses)
    )


def distributor_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distributor's spelling variants to a canonical name."""
    return identity.get_canonical_distributors(Models(spark, folder).distributors)

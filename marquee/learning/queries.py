"""Queries that fit models on a data folder or warehouse and score a held-out period."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics.releases import aggregate_release_weeks
from marquee.learning import competition, forecasts, run_shapes, title_match
from marquee.plans.dimensions import build_movie_dimension
from marquee.plans.enrichment import classify_responses
from marquee.plans.models import Models
from marquee.sources.scratch import materialize


def _load_movies_with_genre(models: Models) -> DataFrame:
    return materialize(build_movie_dimension(models.documents, "genre"))


def final_gross_forecast(
    spark: SparkSession,
    folder: str,
    train_before: date = date(2023, 10, 1),
    opening_date_range: tuple[date, date] = (date(2024, 1, 1), date(2024, 11, 30)),
    slip_factor: float = forecasts.OUTLIER_FACTOR,
) -> DataFrame:
    """Predict a release's twelve-week revenue from its opening week and its metadata."""
    models = Models(spark, folder)
    return forecasts.predict_final_gross(
        models.staged,
        _load_movies_with_genre(models),
        train_before,
        opening_date_range,
        slip_factor=slip_factor,
    )


def next_week_forecast(
    spark: SparkSession,
    folder: str,
    train_before: date = date(2023, 12, 19),
    score_from: date = date(2024, 1, 1),
    slip_factor: float = forecasts.OUTLIER_FACTOR,
) -> DataFrame:
    """Predict next-week revenue for each active release."""
    return forecasts.predict_next_week_revenue(
        Models(spark, folder).staged, train_before, score_from, slip_factor
    )


def significant_drop_risk(
    spark: SparkSession, folder: str, score_from_year: int = 2024
) -> DataFrame:
    """Estimate, per movie week, the probability that revenue falls by more than half."""
    models = Models(spark, folder)
    return forecasts.predict_drop_risk(models.weekly, models.movies, score_from_year)


def run_shape_clusters(
    spark: SparkSession, folder: str, opened_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Group releases into four clusters by their weekly revenue distribution."""
    return run_shapes.cluster_run_shapes(
        aggregate_release_weeks(Models(spark, folder).staged), opened_before
    )


def title_match_model(
    spark: SparkSession, folder: str, train_before: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Match clean titles to stored movies using a model trained on past API responses."""
    models = Models(spark, folder, reuse=True)
    return title_match.predict_title_matches(
        classify_responses(models.responses), models.movies, train_before
    )


def competition_effect(
    spark: SparkSession, folder: str, slip_factor: float = forecasts.OUTLIER_FACTOR
) -> DataFrame:
    """Estimate the revenue a movie in theaters loses when a wide release of its genre opens."""
    models = Models(spark, folder)
    return competition.estimate_competition_effect(
        models.staged, _load_movies_with_genre(models), slip_factor
    )

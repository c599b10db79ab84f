"""Entry points for dashboard reports, built from stored marts or derived from a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.models import Models
from marquee.reports import movies, rankings, trends
from marquee.reports.takings import (
    DerivedRevenueSource,
    RevenueSource,
    get_revenue_source,
)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest dates with revenue data."""
    return trends.get_revenue_date_bounds(get_revenue_source(spark, folder).edges())


def top_titles_all_time(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Rank the top titles by all-time revenue."""
    source = get_revenue_source(spark, folder)
    return rankings.get_top_titles(source.rows(), source.movies(), limit)


def top_titles_by_period(
    spark: SparkSession,
    folder: str,
    periods: Sequence[str] = rankings.PERIODS,
    limit: int = 20,
) -> DataFrame:
    """Rank the top titles by revenue for the last week, the current month and the last year."""
    source = get_revenue_source(spark, folder)
    end_date = source.latest_day()
    revenue_df = source.rows(
        since=min(rankings.get_period_start(period, end_date) for period in periods)
    )
    return rankings.get_top_titles_per_period(
        revenue_df, source.movies(), end_date, periods, limit
    )


def revenue_trend(
    spark: SparkSession,
    folder: str,
    period_days: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return daily total and average per-theater revenue, optionally for the last `period_days`."""
    source = get_revenue_source(spark, folder, reuse=bool(category))
    start_date = source.latest_day() - timedelta(period_days) if period_days else None
    revenue_df = source.rows(start_date)
    return trends.compute_daily_trend(
        revenue_df, source.movies(), source.distributors(), category
    )


def revenue_trend_by_category(
    spark: SparkSession,
    folder: str,
    period_days: Sequence[int] = (30, 90, 365),
    category: str | None = None,
) -> DataFrame:
    """Return the recent daily revenue trend for major, medium and minor distributors."""
    source = get_revenue_source(spark, folder, reuse=True)
    end_date = source.latest_day()
    revenue_df = source.rows(since=end_date - timedelta(max(period_days)))
    return trends.compute_trend_by_category(
        revenue_df,
        source.movies(),
        source.distributors(),
        end_date,
        period_days,
        category,
    )


def revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily revenue to the date dimension so that dates with no data are included."""
    models = Models(spark, folder)
    return trends.build_revenue_calendar(models.staged, models.dates)


def whole_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full date dimension with the revenue for each date."""
    models = Models(spark, folder)
    return trends.build_revenue_calendar(models.staged, models.dates, whole=True)


def distributor_share(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Rank the top distributors by revenue from matched movies, with their revenue shares."""
    return rankings.compute_distributor_shares(get_revenue_source(spark, folder), limit)


def distributor_details(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return lifetime metrics for the top distributors by revenue."""
    return rankings.get_top_distributors(Models(spark, folder).distributors, limit)


def title_list(spark: SparkSession, folder: str) -> DataFrame:
    """List all movie titles in ascending order."""
    return movies.number_titles(Models(spark, folder).movies)


def movie_summary(
    spark: SparkSession, folder: str, title: str | None = None
) -> DataFrame:
    """Summarize the theatrical run of every movie, or of one title."""
    source = get_revenue_source(spark, folder)
    if title is not None:
        source = source.of_title(title)
    return movies.summarize_runs(source.rows(), source.movies())


def _load_title_revenue(
    spark: SparkSession, folder: str, title: str | None
) -> RevenueSource:
    source = get_revenue_source(spark, folder)
    if title is not None:
        return source.of_title(title)
    if not source.models.is_stored:
        source = DerivedRevenueSource(Models(spark, folder, reuse=True))
        source.models.staged_and_movies()
    top_row = rankings.get_top_titles(source.rows(), source.movies(), limit=1).first()
    return source.of_title(top_row["title"] if top_row else None)


def movie_daily_series(
    spark: SparkSession, folder: str, title: str | None = None
) -> DataFrame:
    """Return daily metrics for one title, defaulting to the highest-grossing."""
    source = _load_title_revenue(spark, folder, title)
    return movies.get_daily_series(source.rows(), source.movies())


def movie_weekly_series(
    spark: SparkSession, folder: str, title: str | None = None
) -> DataFrame:
    """Return weekly metrics for one title, defaulting to the highest-grossing."""
    source = _load_title_revenue(spark, folder, title)
    return movies.get_weekly_series(source.models.weekly, source.movies())

"""Movie-level reports. To report on one title, filter the revenue source with `of_title`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import in_calendar
from marquee.functions.numbers import safe_divide, total
from marquee.operators.joins import join_skewed
from marquee.operators.ordering import with_global_window
from marquee.plans.daily import revenue_per_theater
from marquee.plans.weekly import WEEK


def number_titles(movies: DataFrame) -> DataFrame:
    """Return the distinct movie titles, numbered in ascending order."""
    titles = movies.select("title").distinct()
    return with_global_window(titles, [F.asc_nulls_last("title")]).select(
        "position", "title"
    )


def summarize_runs(revenue_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute total revenue, average theater count and maximum daily revenue for each movie."""
    run_totals = revenue_df.groupBy("movie_link").agg(
        total("revenue").alias("revenue"),
        F.sum("theaters").alias("theaters"),
        F.count("theaters").alias("theater_days"),
        F.max("revenue").alias("best_day"),
    )
    return (
        join_skewed(movies, run_totals, ["movie_link"])
        .groupBy("title", "year", "director", "imdb_rating", "released_date")
        .agg(
            total("revenue").alias("total_revenue"),
            safe_divide(F.sum("theaters"), F.sum("theater_days")).alias("avg_theaters"),
            F.max("best_day").alias("max_daily_revenue"),
        )
    )


def get_daily_series(revenue_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return daily metrics for the given movies, ordered by date."""
    return (
        revenue_df.filter(in_calendar(F.col("revenue_date")))
        .join(movies, "movie_link")
        .withColumn("revenue_per_theater", revenue_per_theater())
        .select("title", "revenue_date", "revenue", "theaters", "revenue_per_theater")
        # orderBy samples its input, so shuffle first to avoid scanning the source twice.
        .hint("rebalance")
        .orderBy("revenue_date")
    )


def get_weekly_series(weekly: DataFrame, movies: DataFrame) -> DataFrame:
    """Return weekly metrics for the given movies, ordered by week."""
    return (
        weekly.join(movies.select("movie_key", "title"), "movie_key")
        .select(
            "title",
            *WEEK,
            "weekly_revenue",
            "weekly_theaters",
            "week_start_date",
            "week_end_date",
            "revenue_change_percentage",
            "drop_percentage",
            "run_stage",
            "performance_category",
            "cumulative_revenue",
        )
        .orderBy(*WEEK)
    )

"""The daily revenue fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.keys import date_key, surrogate_key
from marquee.functions.numbers import safe_divide, relative_change, relative_drop, total
from marquee.operators.joins import join_skewed
from marquee.operators.layout import rebalance_by_group
from marquee.operators.ordering import (
    SKEW_THRESHOLD,
    with_series_window,
    find_skewed_groups,
)
from marquee.plans.dimensions import MOVIE_JOIN_COLUMNS
from marquee.plans.staging import ROW_KEY
from marquee.sources.scratch import materialize

DAILY_KEY = ["revenue_key", "movie_key"]


def revenue_per_theater() -> Column:
    """Return a staged row's revenue per theater, or 0 if it has no positive theater count."""
    return F.when(F.col("theaters") > 0, safe_divide("revenue", "theaters")).otherwise(
        0.0
    )


def join_revenue_to_movies(staged_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Left join staged revenue to movies on clean title, producing the daily fact's grain.

    Each staged row appears once per matching movie, or once if unmatched.
    """
    return join_skewed(
        staged_df, movies_df.select(MOVIE_JOIN_COLUMNS), ["clean_title"], "left"
    )


def with_gross(movies_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add `gross`, each movie's total revenue in the daily fact, or null if it has no revenue data."""
    gross_by_title_df = staged_df.groupBy("clean_title").agg(
        total("revenue").alias("gross")
    )
    return join_skewed(movies_df, gross_by_title_df, ["clean_title"], "left")


def _find_skewed_movies(
    staged_df: DataFrame, movies_df: DataFrame, threshold: int
) -> DataFrame | None:
    skewed_titles_df = find_skewed_groups(staged_df, ["clean_title"], threshold)
    if skewed_titles_df is None:
        return None
    movie_keys_df = materialize(
        movies_df.join(skewed_titles_df, "clean_title").select("movie_key")
    )
    return None if movie_keys_df.isEmpty() else movie_keys_df


def daily_fact(
    staged_df: DataFrame,
    movies_df: DataFrame,
    crowded_above: int = SKEW_THRESHOLD,
    by_month: bool = False,
) -> DataFrame:
    """Build the daily revenue fact with dimension keys and day-over-day metrics per series.

    A series is the rows of one movie. Unmatched rows form one series per release, which stays small
    at one row per day. Any number of releases can map to a movie, so titles with more than
    `crowded_above` rows are detected first and split across tasks. `staged_df` is read twice and
    should be a stored table.

    `by_month` rebalances the rows for a write partitioned by month. That shuffle runs before adding
    the keys and ratios, which make up most of the row size and do not compress.
    """
    skewed_keys_df = _find_skewed_movies(staged_df, movies_df, crowded_above)
    joined_df = join_revenue_to_movies(staged_df, movies_df).select(
        *ROW_KEY,
        "movie_key",
        F.when(F.col("movie_key").isNull(), F.col("id")).alias("unmatched_id"),
        "distributor",
        "revenue",
        "theaters",
        "released_date",
    )
    series_df = with_series_window(
        joined_df,
        ["movie_key", "unmatched_id"],
        ["revenue_date", "id"],
        "revenue",
        skewed_keys_df,
    )
    if by_month:
        series_df = rebalance_by_group(series_df, F.trunc("revenue_date", "month"))
    return series_df.withColumns(
        {
            "revenue_key": surrogate_key(*ROW_KEY),
            "date_key": date_key("revenue_date"),
            "distributor_key": surrogate_key("distributor"),
            "revenue_per_theater": revenue_per_theater(),
            "day_over_day_change": relative_change("revenue", "previous"),
            "drop_percentage": relative_drop("revenue", "next"),
            "day_number": F.col("position"),
            "days_since_release": F.datediff("revenue_date", "released_date"),
        }
    ).select(schemas.DAILY_FACT.names)

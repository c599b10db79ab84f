"""Revenue trend reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import in_calendar
from marquee.functions.numbers import coalesce_zero, safe_divide, total
from marquee.operators.joins import join_skewed
from marquee.plans.daily import revenue_per_theater
from marquee.plans.dimensions import count_movies_per_title
from marquee.sources.scratch import materialize


def get_revenue_date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest revenue dates."""
    return df.agg(
        F.min("revenue_date").alias("earliest_date"),
        F.max("revenue_date").alias("latest_date"),
    )


def _aggregate_daily(
    df: DataFrame, movies_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate by day the fact rows that are in the calendar range and have a distributor."""
    shared_titles_df = count_movies_per_title(movies_df, "movie_link").filter(
        F.col("movie_count") > 1
    )
    movie_count = F.coalesce("movie_count", F.lit(1))
    df = df.filter(
        in_calendar(F.col("revenue_date")) & F.col("distributor_link").isNotNull()
    )
    return (
        join_skewed(df, shared_titles_df, ["movie_link"], "left")
        .groupBy(*group_cols, "revenue_date")
        .agg(
            total(F.col("revenue") * movie_count).alias("revenue"),
            F.sum(revenue_per_theater() * movie_count).alias("per_theater"),
            F.sum(F.when(revenue_per_theater().isNotNull(), movie_count)).alias("rows"),
        )
    )


def _trend_aggregates() -> list[Column]:
    return [
        total("revenue").alias("daily_revenue"),
        safe_divide(F.sum("per_theater"), F.sum("rows")).alias(
            "avg_revenue_per_theater"
        ),
    ]


def _aggregate_daily_with_category(
    df: DataFrame,
    movies_df: DataFrame,
    distributors_df: DataFrame,
    category: str | None,
) -> DataFrame:
    """Run `_aggregate_daily` per distributor and add its category, optionally filtering on it."""
    lookup_df = distributors_df.select("distributor_link", "distributor_category")
    if category:
        lookup_df = lookup_df.filter(F.col("distributor_category") == category)
    return _aggregate_daily(df, movies_df, "distributor_link").join(
        lookup_df, "distributor_link"
    )


def compute_daily_trend(
    df: DataFrame,
    movies_df: DataFrame,
    distributors_df: DataFrame,
    category: str | None = None,
) -> DataFrame:
    """Return daily total and mean per-theater revenue, optionally for one distributor category."""
    if category:
        daily_df = _aggregate_daily_with_category(
            df, movies_df, distributors_df, category
        )
    else:
        daily_df = _aggregate_daily(df, movies_df)
    return (
        daily_df.groupBy("revenue_date")
        .agg(*_trend_aggregates())
        .orderBy("revenue_date")
    )


def compute_trend_by_category(
    df: DataFrame,
    movies_df: DataFrame,
    distributors_df: DataFrame,
    end_date: date,
    period_days: Sequence[int] = (30, 90, 365),
    category: str | None = None,
) -> DataFrame:
    """Return the daily trend per distributor category for periods ending on `end_date`.

    If `category` is given, only that category is included.
    """
    daily_df = (
        _aggregate_daily_with_category(df, movies_df, distributors_df, category)
        .groupBy("distributor_category", "revenue_date")
        .agg(*_trend_aggregates())
    )
    return (
        daily_df.select(F.explode(F.lit(list(period_days))).alias("period_days"), "*")
        .filter(F.datediff(F.lit(end_date), "revenue_date") <= F.col("period_days"))
        .orderBy("period_days", "distributor_category", "revenue_date")
    )


def build_revenue_calendar(
    staged_df: DataFrame, dates_df: DataFrame, whole: bool = False
) -> DataFrame:
    """Join daily revenue totals onto the date dimension.

    Unless `whole` is set, the result spans only the first to the last reported date. Days with no
    reports have a `release_count` of 0.
    """
    daily_df = materialize(
        staged_df.filter(in_calendar(F.col("revenue_date")))
        .groupBy("revenue_date")
        .agg(F.count("*").alias("release_count"), total("revenue").alias("revenue"))
    )
    if not whole:
        dates_df = dates_df.filter(
            F.col("date").between(
                *map(F.lit, get_revenue_date_bounds(daily_df).first())
            )
        )
    return dates_df.join(
        daily_df, F.col("date") == F.col("revenue_date"), "left"
    ).select(
        *dates_df.columns,
        F.zeroifnull("release_count").alias("release_count"),
        coalesce_zero("revenue").alias("revenue"),
    )

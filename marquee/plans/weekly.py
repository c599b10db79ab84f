"""Transformations that build the weekly revenue fact table.

Movies that share a title match the same daily rows, so revenue is aggregated by title and week
before the join to movies. This reduces the join input sevenfold and limits each movie's window
partition to the number of weeks in the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.classes import performance_category, run_stage
from marquee.functions.dates import in_calendar, truncate_to_week
from marquee.functions.keys import surrogate_key
from marquee.functions.numbers import (
    coalesce_zero,
    quotient_in_cents,
    safe_divide,
    relative_change,
    relative_drop,
    total,
)
from marquee.plans.dimensions import MOVIE_JOIN_COLUMNS

WEEK = ["year", "week_of_year_iso"]

# Day of month is unique within a week, so a bitmask counts distinct days without an extra shuffle.
_DISTINCT_DAYS = "bit_count(bit_or(shiftleft(1L, dayofmonth(revenue_date))))"


def weekly_rollup(
    staged: DataFrame, movies: DataFrame, iso_year: bool = False
) -> DataFrame:
    """Aggregate revenue in the calendar range by movie and week, adding the run week and stage.

    Weeks are keyed by calendar year and ISO week number, so 2024-12-30 falls in (2024, 1). With
    `iso_year`, it falls in (2025, 1) and weeks are never split at a year boundary.
    """
    revenue_date = F.col("revenue_date")
    year = (
        F.extract(F.lit("yearofweek"), revenue_date)
        if iso_year
        else F.year(revenue_date)
    )
    date_with_revenue = F.when(F.col("revenue") > 0, revenue_date)
    revenue_per_theater = quotient_in_cents(
        total("revenue") * F.count("theaters"), F.sum("theaters")
    )
    weekly_totals = (
        staged.filter(in_calendar(revenue_date))
        .groupBy(
            "clean_title",
            year.alias("year"),
            F.weekofyear(revenue_date).alias("week_of_year_iso"),
        )
        .agg(
            total("revenue").alias("weekly_revenue"),
            safe_divide(F.sum("theaters"), F.count("theaters")).alias(
                "avg_weekly_theaters"
            ),
            F.min(revenue_date).alias("week_start_date"),
            F.max(revenue_date).alias("week_end_date"),
            F.expr(_DISTINCT_DAYS).cast("long").alias("days_in_week"),
            F.min(date_with_revenue).alias("first_revenue_date"),
            F.max(date_with_revenue).alias("last_revenue_date"),
            F.count_if(F.col("theaters") > 0).alias("days_in_theaters"),
            revenue_per_theater.alias("avg_revenue_per_theater"),
        )
    )
    week_number = (F.datediff("week_start_date", "released_date") / 7).cast("int") + 1
    return weekly_totals.join(movies.select(MOVIE_JOIN_COLUMNS), "clean_title").select(
        "movie_key",
        *weekly_totals.drop("clean_title").columns,
        "released_date",
        week_number.alias("week_number_since_release"),
        run_stage(week_number).alias("run_stage"),
    )


def weekly_fact(
    rollup: DataFrame, show_growth: bool = False, by_year: bool = False
) -> DataFrame:
    """Add week-over-week changes and a performance category to the output of `weekly_rollup`.

    `by_year` rebalances the data for a write partitioned by year. The shuffle happens before the
    key and ratio columns are added, while rows are still narrow.
    """
    movie_window = Window.partitionBy("movie_key").orderBy(*WEEK)
    revenue = F.col("weekly_revenue")
    windowed_df = rollup.withColumnsRenamed(
        {
            "avg_weekly_theaters": "weekly_theaters",
            "avg_revenue_per_theater": "revenue_per_theater",
        }
    ).withColumns(
        {
            "previous_week_revenue": F.lag(revenue).over(movie_window),
            "previous_theaters": F.lag("weekly_theaters").over(movie_window),
            "next_revenue": F.lead(revenue).over(movie_window),
            "cumulative_revenue": F.sum(revenue).over(movie_window),
        }
    )
    if by_year:
        windowed_df = windowed_df.hint("rebalance", "year")
    return windowed_df.withColumns(
        {
            "weekly_revenue_key": surrogate_key("movie_key", *WEEK),
            "revenue_change": revenue - coalesce_zero("previous_week_revenue"),
            "revenue_change_percentage": relative_change(
                revenue, "previous_week_revenue"
            ),
            "theater_change_percentage": relative_change(
                "weekly_theaters", "previous_theaters"
            ),
            "drop_percentage": relative_drop(revenue, "next_revenue"),
            "performance_category": performance_category(
                F.col("week_number_since_release"),
                revenue,
                F.col("next_revenue"),
                show_growth,
            ),
        }
    ).select(schemas.WEEKLY_FACT.names)


def movie_weeks(staged: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate revenue by movie and Monday-to-Sunday week, with no calendar range filter."""
    weekly_totals = staged.groupBy(
        "clean_title", truncate_to_week(F.col("revenue_date")).alias("week_start")
    ).agg(
        total("revenue").alias("weekly_revenue"),
        safe_divide(F.sum("theaters"), F.count("theaters")).alias("avg_theaters"),
        F.expr(_DISTINCT_DAYS).alias("days"),
    )
    return weekly_totals.join(movies, "clean_title").select(schemas.MOVIE_WEEKS.names)

"""Rankings of titles and distributors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import in_calendar
from marquee.functions.numbers import safe_divide, total
from marquee.operators.joins import join_skewed
from marquee.operators.ordering import top
from marquee.plans.dimensions import count_movies_per_title
from marquee.reports.takings import RevenueSource

PERIODS = ("last_week", "last_month", "last_year")


def get_period_start(period: str, end_date: date) -> date:
    """Return the start date of the `period` (one of `PERIODS`) that ends on `end_date`."""
    if period == "last_week":
        return end_date - timedelta(days=7)
    if period == "last_month":
        return end_date.replace(day=1)
    if period == "last_year":
        return date(
            end_date.year - 1,
            end_date.month,
            min(end_date.day, 28) if end_date.month == 2 else end_date.day,
        )
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")


def get_top_titles(
    revenue_df: DataFrame,
    movies: DataFrame,
    limit: int = 20,
    per: Sequence[str] = (),
    merge_namesakes: bool = True,
) -> DataFrame:
    """Return the top titles by revenue, overall or grouped by the `per` columns.

    Movies with the same title are aggregated together unless `merge_namesakes` is False.
    """
    title_cols = ["title"] if merge_namesakes else ["title", "imdb_id"]
    movie_revenue = revenue_df.groupBy(*per, "movie_link").agg(
        total("revenue").alias("revenue")
    )
    totals = (
        join_skewed(movies, movie_revenue, ["movie_link"])
        .groupBy(*per, *title_cols)
        .agg(total("revenue").alias("total_revenue"))
    )
    ranked = top(totals, [F.desc_nulls_last("total_revenue"), *title_cols], limit, per)
    return ranked.select(*per, "position", *title_cols, "total_revenue")


def get_top_titles_per_period(
    revenue_df: DataFrame,
    movies: DataFrame,
    end_date: date,
    periods: Sequence[str] = PERIODS,
    limit: int = 20,
) -> DataFrame:
    """Return the top titles per period ending on `end_date`, in one scan of the longest period."""
    start_dates = {period: get_period_start(period, end_date) for period in periods}
    period_structs = [
        F.struct(F.lit(period).alias("period"), F.lit(start_date).alias("start_date"))
        for period, start_date in start_dates.items()
    ]
    revenue_date = F.col("revenue_date")
    period_revenue = (
        revenue_df.filter(
            in_calendar(revenue_date)
            & revenue_date.between(min(start_dates.values()), end_date)
        )
        .select("*", F.inline(F.array(*period_structs)))
        .filter(revenue_date >= F.col("start_date"))
    )
    return get_top_titles(
        period_revenue, movies, limit, per=["period", "start_date"]
    ).select(
        "period",
        "position",
        "start_date",
        F.lit(end_date).alias("end_date"),
        "title",
        "total_revenue",
    )


def compute_distributor_shares(source: RevenueSource, limit: int = 10) -> DataFrame:
    """Rank distributors by revenue from matched movies, with each one's share of the top-N total."""
    movie_revenue = (
        source.rows()
        .filter(F.col("distributor_link").isNotNull())
        .groupBy("distributor_link", "movie_link")
        .agg(total("revenue").alias("revenue"))
    )
    totals = (
        join_skewed(
            movie_revenue,
            count_movies_per_title(source.movies(), "movie_link"),
            ["movie_link"],
        )
        .groupBy("distributor_link")
        .agg(
            total(F.col("revenue") * F.col("movie_count")).alias("total_revenue"),
            F.sum("movie_count").alias("movie_count"),
        )
    )
    totals = source.with_distributor(totals).select(
        "distributor", "total_revenue", "movie_count"
    )
    top_n_revenue = F.sum("total_revenue").over(Window.partitionBy())
    return top(
        totals, [F.desc_nulls_last("total_revenue"), "distributor"], limit
    ).select(
        "position",
        *totals.columns,
        safe_divide("total_revenue", top_n_revenue).alias("share"),
    )


def get_top_distributors(distributors: DataFrame, limit: int = 20) -> DataFrame:
    """Return lifetime metrics for the top distributors by revenue."""
    details = distributors.drop("distributor_key")
    ranked = top(details, [F.desc("total_revenue"), "distributor"], limit)
    return ranked.select("position", *details.columns)

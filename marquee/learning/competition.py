"""Estimate the revenue impact of a wide opening on same-genre movies already in theaters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.analytics.releases import run_days
from marquee.functions.classes import WIDE_RELEASE_THEATERS
from marquee.functions.documents import listed_names
from marquee.functions.numbers import safe_divide
from marquee.learning.forecasts import (
    OUTLIER_FACTOR,
    collect_daily_revenues,
    outlier_adjusted_revenue,
)
from marquee.matching.titles import join_nearest_movie
from marquee.sources.scratch import materialize

_MEASURES = ["hold", "openings"]
_Z_SCORE_95 = 1.96


def _aggregate_genre_weeks(
    staged_df: DataFrame, movies_df: DataFrame, outlier_factor: float
) -> DataFrame:
    """Count wide openings and average `hold` per genre set and week (starting on Friday).

    A release's hold is its change in log revenue between two full weeks, minus its mean change.
    Weeks in which its theater count rises are excluded because they do not reflect competition.
    """
    revenue_date = F.col("revenue_date")
    release_window = Window.partitionBy("id").orderBy("week")
    is_comparable = (
        (F.datediff("week", F.lag("week").over(release_window)) == 7)
        & (F.col("days") + F.lag("days").over(release_window) == 14)
        & (F.col("theaters") <= F.lag("theaters").over(release_window))
    )
    log_change = F.when(
        is_comparable, F.ln(safe_divide("steady", F.lag("steady").over(release_window)))
    )
    weekly_df = materialize(
        run_days(staged_df)
        .groupBy(
            "id",
            "first_date",
            F.date_sub(F.next_day(revenue_date, "Friday"), 7).alias("week"),
        )
        .agg(
            collect_daily_revenues(),
            F.count("*").alias("days"),
            F.median("theaters").alias("theaters"),
            F.min_by("clean_title", revenue_date).alias("clean_title"),
        )
        .withColumn("steady", outlier_adjusted_revenue(outlier_factor))
        .withColumns(
            {"change": log_change, "opens": F.col("week") <= F.col("first_date")}
        )
        .withColumn(
            "hold", F.col("change") - F.avg("change").over(Window.partitionBy("id"))
        )
    )
    genres_df = (
        join_nearest_movie(
            weekly_df.filter("opens").select("id", "clean_title", "first_date"),
            movies_df,
        )
        .join(movies_df, "imdb_id")
        .select("id", F.sort_array(listed_names(F.col("genre"))).alias("genres"))
        .filter(F.size("genres") > 0)
    )
    is_wide_opening = F.col("opens") & (F.col("theaters") >= WIDE_RELEASE_THEATERS)
    return (
        weekly_df.join(genres_df, "id")
        .groupBy("genres", "week")
        .agg(
            F.count("hold").alias("running"),
            F.avg("hold").alias("hold"),
            F.count_if(is_wide_opening).alias("opened"),
        )
    )


def _add_competing_openings(genre_weeks_df: DataFrame) -> DataFrame:
    """For groups with running releases, count distinct same-week wide `openings` sharing a genre."""
    running_df = genre_weeks_df.filter("running > 0")
    genre = F.explode("genres").alias("genre")
    competitor_genres = F.col("genres").alias("rival")
    competitors_df = genre_weeks_df.filter("opened > 0").select(
        "week", genre, "opened", competitor_genres
    )
    openings_df = (
        running_df.select("genres", "week", genre)
        .join(competitors_df, ["week", "genre"])
        .drop("genre")
        .distinct()
        .groupBy("genres", "week")
        .agg(F.sum("opened").cast("double").alias("openings"))
    )
    return (
        running_df.join(openings_df, ["genres", "week"], "left")
        .fillna({"openings": 0.0})
        .withColumn(
            "contested", F.when(F.col("openings") > 0, F.col("running")).otherwise(0)
        )
    )


def _demean_by_group(df: DataFrame, group_col: str) -> DataFrame:
    weight = F.col("running")
    means_df = df.groupBy(group_col).agg(
        *[
            (F.sum(weight * F.col(m)) / F.sum(weight)).alias(f"mean_{m}")
            for m in _MEASURES
        ]
    )
    demeaned_cols = {m: F.col(m) - F.col(f"mean_{m}") for m in _MEASURES}
    return df.join(means_df, group_col).withColumns(demeaned_cols).select(df.columns)


def estimate_competition_effect(
    staged_df: DataFrame, movies_df: DataFrame, outlier_factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Estimate the fraction of weekly revenue a running release loses per same-genre wide opening.

    Holds and openings are demeaned by week to remove seasonality, then by genre set. Returns one
    row per genre, covering every movie that lists it, plus a null-genre row for all movies. The
    95% confidence interval treats each (genre set, week) pair as one observation. `movies_df` must
    include the `genre` column.
    """
    genre_weeks_df = materialize(
        _add_competing_openings(
            materialize(_aggregate_genre_weeks(staged_df, movies_df, outlier_factor))
        )
    )
    genre_weeks_df = _demean_by_group(
        _demean_by_group(genre_weeks_df, "week"), "genres"
    )
    genre_with_rollup = F.explode(F.array_append("genres", F.lit(None).cast("string")))
    weighted_xx = F.col("running") * F.col("openings") ** 2
    weighted_xy = F.col("running") * F.col("openings") * F.col("hold")
    slope = safe_divide(F.sum(weighted_xy), F.sum(weighted_xx))
    sum_squared_scores = (
        F.sum(weighted_xy**2)
        - 2 * slope * F.sum(weighted_xy * weighted_xx)
        + slope**2 * F.sum(weighted_xx**2)
    )
    margin_of_error = _Z_SCORE_95 * safe_divide(
        F.sqrt(F.greatest(sum_squared_scores, F.lit(0.0))), F.sum(weighted_xx)
    )
    return (
        genre_weeks_df.withColumn("genre", genre_with_rollup)
        .groupBy("genre")
        .agg(
            F.sum("running").alias("release_weeks"),
            F.sum("contested").alias("contested_weeks"),
            (-F.expm1(slope)).alias("revenue_lost"),
            (-F.expm1(slope + margin_of_error)).alias("revenue_lost_low"),
            (-F.expm1(slope - margin_of_error)).alias("revenue_lost_high"),
        )
    )

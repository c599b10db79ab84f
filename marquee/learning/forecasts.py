"""Forecast release revenue and the risk of a significant weekly revenue drop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.analytics.releases import aggregate_release_weeks
from marquee.functions.classes import SIGNIFICANT_DROP
from marquee.functions.documents import listed_names
from marquee.functions.numbers import safe_divide, total
from marquee.functions.titles import classify_showing_type
from marquee.learning.forest import with_prediction
from marquee.matching.titles import join_nearest_movie
from marquee.plans.weekly import WEEK
from marquee.sources.scratch import materialize

# Daily revenue above this multiple of the week's median is treated as a reporting error.
OUTLIER_FACTOR = 8.0


def collect_daily_revenues() -> Column:
    """Collect a release week's daily revenues as a sorted array for `outlier_adjusted_revenue`."""
    return F.sort_array(F.collect_list(F.col("revenue").cast("double"))).alias(
        "figures"
    )


def outlier_adjusted_revenue(slip_factor: float) -> Column:
    """Sum a week's revenue, replacing days above `slip_factor` times the median with the median."""
    median = F.col("figures")[((F.size("figures") - 1) / 2).cast("int")]
    return F.aggregate(
        "figures",
        F.lit(0.0),
        lambda acc, x: acc + F.when(x > median * slip_factor, median).otherwise(x),
    )


def _count_holidays(week_start: Column) -> Column:
    """Count the days in a week that fall between Christmas and New Year's Day, inclusive."""
    christmas = F.make_date(F.year(F.date_sub(week_start, 7)), F.lit(12), F.lit(25))
    offset = F.datediff(week_start, christmas)
    return F.greatest(
        F.least(offset + 6, F.lit(7)) - F.greatest(offset, F.lit(0)) + 1, F.lit(0)
    )


def predict_final_gross(
    staged: DataFrame,
    movies: DataFrame,
    train_before: date,
    opening_date_range: tuple[date, date],
    horizon_weeks: int = 12,
    slip_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Predict the total gross of releases in `opening_date_range` from week one and metadata.

    `movies` must include the `genre` column. Box office and vote counts in the metadata are
    excluded to avoid target leakage, since they are only known later.
    """
    is_late_in_week = F.datediff("revenue_date", "first_date") >= 3
    weeks = aggregate_release_weeks(
        staged,
        collect_daily_revenues(),
        F.min_by(F.struct("clean_title", "original_title"), "revenue_date").alias(
            "titles"
        ),
        safe_divide(
            total(F.when(is_late_in_week, F.col("revenue"))), total("revenue")
        ).alias("late_share"),
    ).withColumn("steady", outlier_adjusted_revenue(slip_factor))
    release_window = Window.partitionBy("id")
    releases = materialize(
        weeks.filter(F.col("run_week") <= horizon_weeks)
        .withColumns(
            {
                "actual_revenue": F.sum("revenue").over(release_window),
                "steady_total": F.sum("steady").over(release_window),
            }
        )
        .filter(F.col("run_week") == 1)
        .select("*", "titles.*")
        .withColumnRenamed("revenue", "opening_revenue")
    )
    metadata = (
        join_nearest_movie(releases.select("id", "clean_title", "first_date"), movies)
        .join(movies, "imdb_id")
        .select("id", "days_from_release", "imdb_rating", "genre")
    )
    first_date = F.col("first_date")
    features = [
        F.col("steady"),
        F.col("theaters"),
        safe_divide("steady", "theaters"),
        F.col("days"),
        F.col("late_share"),
        F.weekday(first_date),
        F.dayofyear(first_date),
        classify_showing_type(F.col("original_title")) == "standard",
        F.col("days_from_release"),
        F.col("imdb_rating"),
    ]
    output_cols = ["id", "first_date", "opening_revenue", "actual_revenue"]
    scored = with_prediction(
        releases.join(metadata, "id", "left"),
        [*output_cols, "steady"],
        features,
        label=F.ln(safe_divide("steady_total", "steady")),
        train_on=first_date < train_before,
        score=first_date.between(*opening_date_range),
        tags=listed_names(F.col("genre")),
    )
    return scored.select(
        *output_cols,
        _prediction_to_revenue("opening_revenue").alias("predicted_revenue"),
    )


def _prediction_to_revenue(fallback_col: str) -> Column:
    return F.coalesce(
        F.col("steady") * F.exp("prediction"), F.col(fallback_col).cast("double")
    )


def predict_next_week_revenue(
    staged: DataFrame,
    train_before: date,
    score_from: date,
    slip_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Predict next-week revenue for each full week from release history and calendar features."""
    window = Window.partitionBy("id").orderBy("run_week")
    week = F.col("run_week")
    week_start = F.col("week_start")
    is_full_week = F.col("days") == 7
    is_comparable = (
        (F.lag(week).over(window) == week - 1)
        & is_full_week
        & F.lag(is_full_week).over(window)
    )
    weeks = aggregate_release_weeks(
        staged, collect_daily_revenues(), F.median("theaters").alias("screens")
    )
    history = weeks.withColumn(
        "steady", outlier_adjusted_revenue(slip_factor)
    ).withColumns(
        {
            "hold": F.when(
                is_comparable, F.ln(safe_divide("steady", F.lag("steady").over(window)))
            ),
            "expansion": F.ln(safe_divide("screens", F.lag("screens").over(window))),
            "slope": safe_divide(
                F.ln(safe_divide("steady", F.first("steady").over(window))), week - 1
            ),
            "actual_next": F.lead("revenue").over(window),
            "steady_next": F.lead("steady").over(window),
            "is_example": is_full_week
            & F.lead(is_full_week).over(window)
            & (F.lead(week).over(window) == week + 1),
        }
    )
    features = [
        week,
        F.col("screens"),
        safe_divide("steady", "screens"),
        F.col("hold"),
        F.avg("hold").over(window.rowsBetween(-3, 0)),
        F.col("slope"),
        F.col("expansion"),
        F.first("screens").over(window),
        _count_holidays(F.date_add(week_start, 7)) - _count_holidays(week_start),
        _count_holidays(week_start) - _count_holidays(F.date_sub(week_start, 7)),
    ]
    output_cols = ["id", "run_week", "revenue", "actual_next"]
    scored = with_prediction(
        history,
        [*output_cols, "steady"],
        features,
        label=F.ln(safe_divide("steady_next", "steady")),
        train_on=F.col("is_example") & (week_start < train_before),
        score=F.col("is_example") & (week_start >= score_from),
    )
    return scored.select(
        *output_cols, _prediction_to_revenue("revenue").alias("predicted_next")
    )


def predict_drop_risk(
    weekly: DataFrame, movies: DataFrame, score_from_year: int
) -> DataFrame:
    """Predict, per movie week, the probability that revenue falls by more than half next week."""
    window = Window.partitionBy("movie_key").orderBy(*WEEK)
    features = [
        F.row_number().over(window),
        F.col("week_number_since_release"),
        F.col("week_of_year_iso"),
        F.col("days_in_week"),
        F.weekday("week_end_date"),
        F.col("weekly_revenue"),
        F.col("weekly_theaters"),
        F.col("revenue_per_theater"),
        F.col("revenue_change_percentage"),
        F.lag("revenue_change_percentage").over(window),
        F.col("theater_change_percentage"),
        safe_divide("weekly_revenue", "cumulative_revenue"),
        F.col("imdb_rating"),
    ]
    dropped = F.col("dropped")
    output_cols = ["weekly_revenue_key", "movie_key", *WEEK, "dropped"]
    examples = weekly.join(
        movies.select("movie_key", "imdb_rating"), "movie_key", "left"
    )
    scored = with_prediction(
        examples.withColumn(
            "dropped", F.col("drop_percentage") > SIGNIFICANT_DROP / 100
        ),
        output_cols,
        features,
        label=dropped,
        train_on=dropped.isNotNull() & (F.col("year") < score_from_year),
        score=dropped.isNotNull() & (F.col("year") >= score_from_year),
    )
    return scored.select(
        *output_cols, F.coalesce("prediction", F.lit(0.5)).alias("risk")
    )

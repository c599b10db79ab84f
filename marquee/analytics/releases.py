"""Per-release metrics, measured from each release's first day. No movie metadata is required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.classes import WIDE_RELEASE_THEATERS
from marquee.functions.dates import in_calendar
from marquee.functions.numbers import safe_divide, total
from marquee.operators.ordering import compute_cumulative_counts, quantile


def run_days(staged: DataFrame) -> DataFrame:
    """Filter to positive revenue within the calendar range and add `first_date` and `run_week`."""
    days = staged.filter((F.col("revenue") > 0) & in_calendar(F.col("revenue_date")))
    first_date = F.first("revenue_date").over(
        Window.partitionBy("id").orderBy("revenue_date")
    )
    run_week = (F.datediff("revenue_date", "first_date") / 7).cast("int") + 1
    return days.withColumn("first_date", first_date).withColumn("run_week", run_week)


def aggregate_release_weeks(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate daily rows to one row per release and run week, including any `extra_aggs`."""
    week_start = F.date_add("first_date", (F.col("run_week") - 1) * 7)
    running_total = F.sum("revenue").over(Window.partitionBy("id").orderBy("run_week"))
    return (
        run_days(staged)
        .groupBy("id", "run_week", "first_date", week_start.alias("week_start"))
        .agg(
            total("revenue").alias("revenue"),
            F.count("*").cast("int").alias("days"),
            F.max("theaters").alias("theaters"),
            *extra_aggs,
        )
        .withColumn("cumulative_revenue", running_total)
    )


def pivot_opening_weeks(weeks: DataFrame, num_weeks: int) -> DataFrame:
    """Pivot the output of `aggregate_release_weeks` to one row per release.

    Columns `week1`, `week2` and so on hold the weekly revenue, or null for a missing week.
    """
    return (
        weeks.filter(F.col("run_week") <= num_weeks)
        .groupBy("id", "first_date")
        .agg(
            *[
                F.max(F.when(F.col("run_week") == week, F.col("revenue"))).alias(
                    f"week{week}"
                )
                for week in range(1, num_weeks + 1)
            ]
        )
    )


def compute_longevity_metrics(staged: DataFrame) -> DataFrame:
    """Compute each release's opening-week and total revenue, peak date and days to 50% and 90%."""
    release_window = Window.partitionBy("id").orderBy("revenue_date")
    unbounded_window = release_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age_days = F.datediff("revenue_date", "first_date")
    opening_revenue = total(F.when(F.col("run_week") == 1, F.col("revenue")))

    def days_to_reach(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("final") * percent, age_days)
        )

    return (
        run_days(staged)
        .withColumns(
            {
                "so_far": F.sum("revenue").over(release_window),
                "final": F.sum("revenue").over(unbounded_window),
                "best": F.max("revenue").over(unbounded_window),
            }
        )
        .groupBy("id", "first_date")
        .agg(
            opening_revenue.alias("opening_revenue"),
            total("revenue").alias("total_revenue"),
            safe_divide(total("revenue"), opening_revenue).alias("multiple"),
            F.min(
                F.when(F.col("revenue") == F.col("best"), F.col("revenue_date"))
            ).alias("peak_date"),
            days_to_reach(50).alias("days_to_half"),
            days_to_reach(90).alias("days_to_90"),
        )
    )


def compute_retention_curves(weeks: DataFrame) -> DataFrame:
    """Compute quartiles of revenue relative to the opening week, by release width and run week."""
    release_window = Window.partitionBy("id").orderBy("run_week")
    opening_theaters = F.first("theaters").over(release_window)
    width = (
        F.when(opening_theaters.isNull(), "unknown")
        .when(opening_theaters >= WIDE_RELEASE_THEATERS, "wide")
        .otherwise("limited")
    )
    weekly_retention = weeks.withColumns(
        {
            "width": width,
            "retention": safe_divide(
                "revenue", F.first("revenue").over(release_window)
            ),
        }
    )
    quartiles = {
        f"p{percent}": quantile("retention", percent) for percent in (25, 50, 75)
    }
    cohort_size = F.first("release_count").over(
        Window.partitionBy("width").orderBy("run_week")
    )
    return (
        compute_cumulative_counts(weekly_retention, ["width", "run_week"], "retention")
        .groupBy("width", "run_week")
        .agg(
            F.sum("count").alias("release_count"),
            *[value.alias(name) for name, value in quartiles.items()],
        )
        .withColumn("still_running", safe_divide("release_count", cohort_size))
        .select("width", "run_week", "release_count", "still_running", *quartiles)
    )


def fit_revenue_decay(weeks: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Fit a least-squares regression of log revenue on run week for each release's full weeks."""
    log_revenue = F.ln("revenue")
    age_weeks = F.col("run_week") - 1
    has_variance = F.min("revenue") < F.max("revenue")
    r_squared = safe_divide(
        F.pow(F.covar_pop(log_revenue, age_weeks), 2),
        F.var_pop(log_revenue) * F.var_pop(age_weeks),
    )
    return (
        weeks.filter(F.col("days") == 7)
        .groupBy("id")
        .agg(
            F.count("*").cast("int").alias("weeks_used"),
            F.exp(F.regr_intercept(log_revenue, age_weeks)).alias("fitted_opening"),
            F.exp(F.regr_slope(log_revenue, age_weeks)).alias("weekly_retention"),
            F.when(has_variance, r_squared).alias("r_squared"),
        )
        .filter(F.col("weeks_used") >= min_weeks)
    )


def find_daily_outliers(staged: DataFrame, factor: int = 4) -> DataFrame:
    """Find days more than `factor` times above or below the same weekday in both adjacent weeks."""
    release_window = Window.partitionBy("id").orderBy("day_number")
    revenue = F.col("revenue")
    week_before = F.col("week_before")
    week_after = F.col("week_after")
    outlier_type = F.when(
        revenue > F.greatest(week_before, week_after) * factor, "spike"
    ).when(revenue * factor < F.least(week_before, week_after), "dip")
    return (
        staged.filter(revenue > 0)
        .withColumn("day_number", F.unix_date("revenue_date"))
        .select(
            "id",
            "revenue_date",
            revenue,
            F.max(revenue)
            .over(release_window.rangeBetween(-7, -7))
            .alias("week_before"),
            F.max(revenue).over(release_window.rangeBetween(7, 7)).alias("week_after"),
        )
        .withColumns(
            {
                "expected_revenue": F.sqrt(week_before.cast("double") * week_after),
                "kind": outlier_type,
            }
        )
        .dropna(subset=["expected_revenue", "kind"])
    )


def interpolate_revenue_gaps(staged: DataFrame, max_gap_days: int = 6) -> DataFrame:
    """Linearly interpolate revenue across short gaps between a release's known values.

    Each staged row generates estimates for its own date, if its revenue is null, and for the
    missing dates before the next row.
    """
    day = F.col("revenue_date")
    release_window = Window.partitionBy("id").orderBy(day)
    known_point = F.when(F.isnotnull("revenue"), F.struct(day.alias("day"), "revenue"))
    prev_point = F.col("before")
    next_point = F.col("after")
    span_days = F.datediff(next_point["day"], prev_point["day"])
    weighted_delta = (next_point["revenue"] - prev_point["revenue"]) * F.datediff(
        "gap_day", prev_point["day"]
    )
    fill_start = F.date_add(day, F.isnotnull("revenue").cast("int"))
    return (
        staged.withColumn("known", known_point)
        .withColumns(
            {
                "before": F.last("known", ignorenulls=True).over(release_window),
                "after": F.expr("lead(known) IGNORE NULLS").over(release_window),
                "last_open": F.date_sub(F.lead(day).over(release_window), 1),
            }
        )
        .filter((span_days - 1 <= max_gap_days) & (fill_start <= F.col("last_open")))
        .withColumn("gap_day", F.explode(F.sequence(fill_start, "last_open")))
        .select(
            "id",
            F.col("gap_day").alias("revenue_date"),
            (span_days - 1).alias("gap_days"),
            safe_divide(
                prev_point["revenue"] * span_days + weighted_delta, span_days
            ).alias("estimated_revenue"),
            F.when(F.col("gap_day") == day, "unreadable")
            .otherwise("absent")
            .alias("reason"),
        )
    )

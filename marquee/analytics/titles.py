"""Title-level metrics across releases, and week-over-week movie performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import coalesce_zero, safe_divide, total
from marquee.functions.titles import classify_showing_type
from marquee.operators.joins import join_null_safe, join_skewed
from marquee.operators.ordering import compute_cumulative_counts, median
from marquee.plans.daily import with_gross
from marquee.plans.weekly import WEEK
from marquee.sources.scratch import materialize

# Maximum difference in days between consecutive reported dates within a run.
MAX_RUN_GAP_DAYS = 14


def sessionize_title_runs(staged: DataFrame) -> DataFrame:
    """Split each title's history into runs at gaps of more than two weeks.

    Dates are pre-aggregated into buckets too short to contain such a gap. The gap-detection window
    then processes one row per bucket, regardless of how many releases share the title.
    """
    bucket_days = MAX_RUN_GAP_DAYS + 1
    day = F.col("revenue_date")
    day_bit = F.expr(f"shiftleft(1, pmod(unix_date(revenue_date), {bucket_days}))")
    bucket = F.floor(F.unix_date(day) / bucket_days).alias("span")
    release_buckets = materialize(
        staged.groupBy("clean_title", bucket, "id").agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.bit_or(day_bit).alias("day_bits"),
            total("revenue").alias("revenue"),
        )
    ).filter(F.col("clean_title") != "")
    date_bounds = [
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    ]
    title_window = Window.partitionBy("clean_title").orderBy("span")
    gap_days = F.datediff("start_date", F.lag("end_date").over(title_window))
    title_buckets = (
        release_buckets.groupBy("clean_title", "span")
        .agg(*date_bounds, F.bit_count(F.bit_or("day_bits")).alias("days"))
        .withColumn("opens_run", F.coalesce(gap_days > MAX_RUN_GAP_DAYS, F.lit(True)))
        .withColumn(
            "run_number", F.count_if("opens_run").over(title_window).cast("int")
        )
    )
    run_keys = ["clean_title", "run_number"]
    run_totals = (
        join_skewed(
            release_buckets,
            title_buckets.select(*run_keys, "span"),
            ["clean_title", "span"],
            "left",
        )
        .groupBy(run_keys)
        .agg(
            F.count_distinct("id").alias("release_count"),
            total("revenue").alias("revenue"),
        )
    )
    duration_days = F.datediff("end_date", "start_date") + 1
    return (
        title_buckets.groupBy(run_keys)
        .agg(*date_bounds, F.sum("days").alias("days_reported"))
        .withColumn("days_missing", duration_days - F.col("days_reported"))
        .join(run_totals, run_keys)
    )


def aggregate_revenue_by_showing_type(staged: DataFrame) -> DataFrame:
    """Sum standard, reissue and premium revenue for each title with non-standard showings."""

    def sum_revenue_for(*showing_types: str) -> Column:
        return coalesce_zero(
            total(F.when(F.col("kind").isin(*showing_types), F.col("revenue")))
        )

    total_revenue = total("revenue")
    is_non_standard = (F.col("kind") != "standard") & (F.col("clean_title") != "")
    return (
        staged.groupBy("clean_title", "original_title", "id")
        .agg(total_revenue.alias("revenue"))
        .withColumn("kind", classify_showing_type(F.col("original_title")))
        .groupBy("clean_title")
        .agg(
            F.count_distinct("id").alias("release_count"),
            sum_revenue_for("standard").alias("standard_revenue"),
            sum_revenue_for("reissue").alias("reissue_revenue"),
            sum_revenue_for("premium").alias("premium_revenue"),
            F.when(
                total_revenue > 0,
                safe_divide(sum_revenue_for("reissue", "premium"), total_revenue),
            ).alias("extra_share"),
            F.bool_or(is_non_standard).alias("has_extras"),
        )
        .filter("has_extras")
        .drop("has_extras")
    )


def compute_rating_stats(staged: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute median gross and the rating/log-gross correlation per year and age certificate."""
    group_cols = ["year", "rated"]
    movies_with_gross = materialize(
        with_gross(movies, staged)
        .filter(F.col("gross") > 0)
        .select(*group_cols, "gross", "imdb_rating")
    )
    rating = F.col("imdb_rating").cast("double")
    log_gross = F.when(rating.isNotNull(), F.ln("gross"))
    has_variance = (F.min(rating) < F.max(rating)) & (
        F.min(log_gross) < F.max(log_gross)
    )
    is_correlation_defined = (F.count(rating) >= 3) & has_variance
    correlation = safe_divide(
        F.covar_pop(rating, log_gross), F.stddev_pop(rating) * F.stddev_pop(log_gross)
    )
    ratings = movies_with_gross.groupBy(group_cols).agg(
        F.avg(rating).alias("avg_rating"),
        F.when(is_correlation_defined, correlation).alias("rating_correlation"),
    )
    medians = (
        compute_cumulative_counts(movies_with_gross, group_cols, "gross")
        .groupBy(group_cols)
        .agg(F.sum("count").alias("movie_count"), median("gross").alias("median_gross"))
    )
    return join_null_safe(medians, ratings, group_cols, "inner")


def compute_class_transitions(weekly: DataFrame) -> DataFrame:
    """Compute transition counts and shares between weekly performance classes, by run stage."""
    next_category = F.lead("performance_category").over(
        Window.partitionBy("movie_key").orderBy(*WEEK)
    )
    source_cols = ["run_stage", "from_category"]
    outgoing_total = F.sum("transitions").over(Window.partitionBy(*source_cols))
    return (
        weekly.withColumn("to_category", next_category)
        .withColumnRenamed("performance_category", "from_category")
        .filter(F.col("to_category").isNotNull())
        .groupBy(*source_cols, "to_category")
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", safe_divide("transitions", outgoing_total))
    )

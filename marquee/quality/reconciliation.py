"""Reconciliation of warehouse layers against each other and against movie metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import in_calendar
from marquee.functions.numbers import coalesce_zero, total
from marquee.operators.joins import join_skewed
from marquee.operators.keyed import latest
from marquee.plans.daily import with_gross
from marquee.plans.dimensions import build_movie_dimension, count_movies_per_title
from marquee.plans.staging import RAW_DEDUP_ORDER, ROW_KEY, has_key, cast_to_staging


def compute_layer_totals(
    raw: DataFrame, staged: DataFrame, daily: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Compute yearly row counts and revenue per layer to reveal dropped rows or join fan-out."""
    year = F.year("revenue_date").alias("year")
    is_unmatched = F.col("movie_key").isNull() | ~in_calendar(F.col("revenue_date"))
    layer_totals = [
        raw.groupBy(year).agg(
            F.count("*").alias("raw_rows"), F.count_if(~has_key()).alias("keyless_rows")
        ),
        staged.groupBy(year).agg(
            F.count("*").alias("staged_rows"), total("revenue").alias("staged_revenue")
        ),
        daily.groupBy(year).agg(
            F.count("*").alias("daily_rows"),
            total("revenue").alias("daily_revenue"),
            total(F.when(is_unmatched, F.col("revenue"))).alias("unmatched_revenue"),
        ),
        weekly.groupBy("year").agg(total("weekly_revenue").alias("weekly_revenue")),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_totals
    )
    metric_cols = combined_df.drop("year").columns
    return combined_df.groupBy("year").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols]
    )


def derive_layer_totals(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Derive the `compute_layer_totals` result in one scan of `raw`, without building each layer."""
    raw_records = raw.select(*ROW_KEY, *RAW_DEDUP_ORDER)
    staged = cast_to_staging(
        latest(raw_records, ROW_KEY, RAW_DEDUP_ORDER, F.count("*").alias("reports"))
    )
    revenue = F.when(has_key(), F.col("revenue"))
    title_totals = staged.groupBy(
        F.year("revenue_date").alias("year"), "clean_title"
    ).agg(
        F.sum("reports").alias("reports"),
        F.sum(F.when(~has_key(), F.col("reports")).otherwise(0)).alias("keyless"),
        F.count_if(has_key()).alias("rows"),
        total(revenue).alias("revenue"),
        total(F.when(in_calendar(F.col("revenue_date")), revenue)).alias("dated"),
    )
    fanout_factor = F.coalesce("movie_count", F.lit(1))
    daily_revenue = coalesce_zero(total(F.col("revenue") * fanout_factor))
    weekly_revenue = coalesce_zero(total(F.col("dated") * F.col("movie_count")))
    return (
        join_skewed(
            title_totals, count_movies_per_title(movies), ["clean_title"], "left"
        )
        .groupBy("year")
        .agg(
            F.sum("reports").alias("raw_rows"),
            F.sum("keyless").alias("keyless_rows"),
            F.sum("rows").alias("staged_rows"),
            coalesce_zero(total("revenue")).alias("staged_revenue"),
            F.sum(F.col("rows") * fanout_factor).alias("daily_rows"),
            daily_revenue.alias("daily_revenue"),
            (daily_revenue - weekly_revenue).alias("unmatched_revenue"),
            weekly_revenue.alias("weekly_revenue"),
        )
    )


def reconcile_box_office(
    staged: DataFrame, movies: DataFrame, tolerance_percent: int = 5
) -> DataFrame:
    """Compare each movie's summed daily revenue with the box office total in its metadata."""
    expected = F.col("box_office_total")
    difference = F.col("difference")
    status = (
        F.when(difference.isNull() | (expected <= 0), "unknown")
        .when(F.abs(difference) * 100 <= expected * tolerance_percent, "agrees")
        .when(difference > 0, "over")
        .otherwise("under")
    )
    return (
        with_gross(movies, staged)
        .select(
            "imdb_id",
            "title",
            expected,
            F.col("gross").alias("reported_revenue"),
            (F.col("gross") - expected).alias("difference"),
        )
        .withColumn("status", status)
    )


def find_retired_movies(movies: DataFrame, changed_documents: DataFrame) -> DataFrame:
    """Find movies whose key `changed_documents` replaces or removes, with any `new_movie_key`."""
    new_keys = build_movie_dimension(changed_documents).selectExpr(
        "imdb_id", "movie_key AS new_movie_key"
    )
    return (
        movies.join(changed_documents, "imdb_id", "left_semi")
        .join(new_keys, "imdb_id", "left")
        .filter(~F.col("movie_key").eqNullSafe(F.col("new_movie_key")))
    )


def summarize_orphaned_facts(
    daily: DataFrame, weekly: DataFrame, retired_movies: DataFrame
) -> DataFrame:
    """Return row counts and revenue per fact table for each key from `find_retired_movies`."""

    def aggregate_by_movie(
        table_name: str, fact_df: DataFrame, revenue_col: str
    ) -> DataFrame:
        return fact_df.groupBy(F.lit(table_name).alias("table_name"), "movie_key").agg(
            F.count("*").alias("orphan_rows"), total(revenue_col).alias("revenue")
        )

    return (
        aggregate_by_movie("daily_fact", daily, "revenue")
        .union(aggregate_by_movie("weekly_fact", weekly, "weekly_revenue"))
        .join(retired_movies, "movie_key")
        .select(
            "table_name",
            "movie_key",
            "imdb_id",
            "new_movie_key",
            "orphan_rows",
            "revenue",
        )
    )

"""Market-level and distributor-level revenue metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.classes import distributor_category
from marquee.functions.dates import fiscal_quarter, fiscal_year, in_calendar, is_weekend
from marquee.functions.numbers import coalesce_zero, safe_divide, total
from marquee.operators.joins import join_skewed
from marquee.operators.ordering import top
from marquee.sources.scratch import materialize

# Exactly 52 weeks, so weekdays align in year-over-year comparisons.
_YEAR_DAYS = 364


def compute_fiscal_totals(staged: DataFrame) -> DataFrame:
    """Roll up revenue and release counts by fiscal year, quarter and distributor category.

    `level` is the number of those three columns that a row is grouped by. Dates outside the
    calendar range count only towards the distributor's category.
    """
    day = F.when(in_calendar(F.col("revenue_date")), F.col("revenue_date"))
    fiscal_cols = [
        fiscal_year(day).alias("fiscal_year"),
        fiscal_quarter(day).alias("fiscal_quarter"),
    ]
    group_cols = ["fiscal_year", "fiscal_quarter", "distributor_category"]
    releases = materialize(
        staged.groupBy(*fiscal_cols, "distributor", "id").agg(
            total("revenue").alias("revenue"),
            total(F.when(is_weekend(day), F.col("revenue"))).alias("weekend_revenue"),
        )
    )
    categories = releases.groupBy("distributor").agg(
        distributor_category(total("revenue")).alias("distributor_category")
    )
    categorized = (
        join_skewed(releases, categories, ["distributor"], "left")
        .filter(F.col("fiscal_year").isNotNull())
        .fillna({"distributor_category": "Unknown"})
    )
    totals = categorized.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        coalesce_zero(total("revenue")).alias("revenue"),
        coalesce_zero(total("weekend_revenue")).alias("weekend_revenue"),
        F.count_distinct("id").alias("release_count"),
    )
    return totals.select("level", *totals.drop("level").columns)


def compute_monthly_concentration(staged: DataFrame) -> DataFrame:
    """Compute each month's leading distributor, top-four share and Herfindahl-Hirschman index."""
    distributor_revenue = (
        staged.filter((F.col("revenue") > 0) & F.col("distributor").isNotNull())
        .groupBy(F.trunc("revenue_date", "month").alias("month_start"), "distributor")
        .agg(total("revenue").alias("own"))
    )
    market_totals = distributor_revenue.groupBy("month_start").agg(
        total("own").alias("revenue"),
        F.count("*").alias("distributor_count"),
        F.sum(F.pow("own", 2)).alias("squares"),
    )
    leaders = (
        top(distributor_revenue, [F.desc("own"), "distributor"], 4, ["month_start"])
        .groupBy("month_start")
        .agg(
            F.min_by("distributor", "position").alias("leader"),
            F.max("own").alias("leading"),
            total("own").alias("top4"),
        )
    )
    return market_totals.join(leaders, "month_start").select(
        "month_start",
        "revenue",
        "distributor_count",
        "leader",
        safe_divide("leading", "revenue").alias("leader_share"),
        safe_divide("top4", "revenue").alias("top4_share"),
        safe_divide("squares", F.pow("revenue", 2)).alias("concentration"),
    )


def _aggregate_daily_distributor_revenue(staged: DataFrame) -> DataFrame:
    return (
        staged.filter(F.col("distributor").isNotNull())
        .groupBy("distributor", "revenue_date")
        .agg(coalesce_zero(total("revenue")).alias("revenue"))
    )


def compute_rolling_revenue(staged: DataFrame) -> DataFrame:
    """Compute rolling revenue per distributor over 7 and 28 calendar days, with YoY change."""
    distributor_window = Window.partitionBy("distributor").orderBy("day_number")

    def rolling_sum(window_days: int, offset_days: int = 0) -> Column:
        frame = distributor_window.rangeBetween(
            1 - window_days - offset_days, -offset_days
        )
        return coalesce_zero(F.sum("revenue").over(frame))

    yoy_change = F.when(
        F.col("year_ago_28d") > 0, safe_divide("revenue_28d", "year_ago_28d") - 1
    )
    return (
        _aggregate_daily_distributor_revenue(staged)
        .withColumn("day_number", F.unix_date("revenue_date"))
        .withColumns(
            {
                "revenue_7d": rolling_sum(7),
                "revenue_28d": rolling_sum(28),
                "year_ago_28d": rolling_sum(28, _YEAR_DAYS),
            }
        )
        .withColumn("year_change", yoy_change)
        .drop("day_number")
    )


def build_size_class_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each distributor's size class, based on cumulative revenue."""
    distributor_window = Window.partitionBy("distributor").orderBy("revenue_date")
    category = F.col("distributor_category")
    return (
        _aggregate_daily_distributor_revenue(staged)
        .withColumn("cumulative_revenue", F.sum("revenue").over(distributor_window))
        .withColumn(
            "distributor_category", distributor_category(F.col("cumulative_revenue"))
        )
        .withColumn(
            "continues", category.eqNullSafe(F.lag(category).over(distributor_window))
        )
        .filter(~F.col("continues"))
        .select(
            "distributor",
            F.col("revenue_date").alias("valid_from"),
            F.lead("revenue_date").over(distributor_window).alias("valid_to"),
            category,
            "cumulative_revenue",
        )
    )

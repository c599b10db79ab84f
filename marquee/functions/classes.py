"""Classification rules for distributors and movie weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue in dollars above which a distributor is major or medium.
MAJOR_REVENUE_THRESHOLD = 1_000_000_000
MEDIUM_REVENUE_THRESHOLD = 100_000_000

# Inclusive upper bounds, in weeks since release, of the early and middle stages of a run.
LAST_EARLY_WEEK = 4
LAST_MID_WEEK = 8

# Week-over-week revenue drop thresholds in percent: significant (exclusive), moderate (inclusive).
SIGNIFICANT_DROP = 50
MODERATE_DROP = 20

# Minimum opening-week theater count for a wide release.
WIDE_RELEASE_THEATERS = 600


def distributor_category(revenue: Column) -> Column:
    """Classify a distributor's size by its revenue."""
    return (
        F.when(revenue > MAJOR_REVENUE_THRESHOLD, "Major")
        .when(revenue > MEDIUM_REVENUE_THRESHOLD, "Medium")
        .otherwise("Minor")
    )


def run_stage(week_number: Column) -> Column:
    """Return the stage of a theatrical run. Previews count as early weeks, a null week as late."""
    return (
        F.when(week_number == 1, "Opening Week")
        .when(week_number <= LAST_EARLY_WEEK, "Early Weeks")
        .when(week_number <= LAST_MID_WEEK, "Mid Run")
        .otherwise("Late Run")
    )


def performance_category(
    week_number: Column,
    revenue: Column,
    next_revenue: Column,
    show_growth: bool = False,
) -> Column:
    """Classify the revenue change to the next week. Growth is 'Stable' unless `show_growth` is set.

    Thresholds are compared using exact amounts because 1 - 80 / 100 < 0.2 in floating point.
    """
    scaled_drop = F.when(revenue > 0, (revenue - next_revenue) * 100)
    return (
        F.when(week_number == 1, "Opening")
        .when(scaled_drop.isNull(), "Unknown")
        .when(scaled_drop > revenue * SIGNIFICANT_DROP, "Significant Drop")
        .when(scaled_drop >= revenue * MODERATE_DROP, "Moderate Drop")
        .when(scaled_drop < 0, "Growth" if show_growth else "Stable")
        .otherwise("Stable")
    )

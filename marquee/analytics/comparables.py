"""Find releases with similar revenue in their opening weeks, as comparables for planning."""

from __future__ import annotations

from math import log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.analytics.releases import pivot_opening_weeks
from marquee.operators.neighbours import find_nearest_neighbours
from marquee.sources.scratch import materialize

PROFILE_WEEKS = 4

# Seven days at the maximum revenue that a staged row can hold.
_MAX_WEEKLY_REVENUE = 7e16


def find_comparable_releases(weeks: DataFrame, count: int = 5) -> DataFrame:
    """Find nearest neighbours by log weekly revenue for releases with all four opening weeks."""
    feature_cols = [f"week{week}" for week in range(1, PROFILE_WEEKS + 1)]
    openings = pivot_opening_weeks(weeks, PROFILE_WEEKS).dropna()
    profiles = materialize(
        openings.select("id", *[F.ln(name).alias(name) for name in feature_cols])
    )
    radius = log(_MAX_WEEKLY_REVENUE) * sqrt(PROFILE_WEEKS)
    neighbours = find_nearest_neighbours(profiles, feature_cols, radius, count)
    return neighbours.withColumnRenamed("neighbour", "comparable_id")

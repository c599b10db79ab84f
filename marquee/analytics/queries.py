"""Analytics queries that run against a data folder or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.analytics import charts, demand, market, releases, sketches, talent, titles
from marquee.analytics.comparables import find_comparable_releases
from marquee.plans.models import Models
from marquee.sources.warehouse import Warehouse


def daily_chart(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return each day's top releases with market share and previous position."""
    return charts.rank_daily_top_releases(Models(spark, folder).staged, limit)


def weekend_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all releases by revenue for each weekend."""
    return charts.rank_weekend_releases(Models(spark, folder).staged)


def fiscal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and release counts by fiscal period and distributor category."""
    return market.compute_fiscal_totals(Models(spark, folder).staged)


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly market concentration and the leading distributors' market share."""
    return market.compute_monthly_concentration(Models(spark, folder).staged)


def rolling_distributor_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each distributor's rolling revenue and year-over-year change."""
    return market.compute_rolling_revenue(Models(spark, folder).staged)


def distributor_class_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which each distributor was minor, medium or major."""
    return market.build_size_class_history(Models(spark, folder).staged)


def market_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's demand index relative to its month."""
    return demand.compute_daily_demand_index(Models(spark, folder).staged)


def approx_distinct_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Store an HLL sketch per distributor and year, then estimate distinct releases from them."""
    hll_sketches = sketches.release_sketches(Models(spark, folder).raw)
    table = Warehouse.scratch(spark).table("release_sketches", hll_sketches.schema)
    table.append(hll_sketches)
    return sketches.estimate_distinct_releases(table.read())


def approx_theater_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 revenue per theater, by distributor and overall."""
    return sketches.estimate_theater_quantiles(Models(spark, folder).staged)


def talent_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate movie revenue for each director and actor."""
    models = Models(spark, folder)
    return talent.aggregate_talent_revenue(models.staged, models.movies)


def talent_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score directors and actors by PageRank centrality in the collaboration graph."""
    return talent.influence(Models(spark, folder).movies)


def rating_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate audience rating with revenue for each age certificate and year."""
    models = Models(spark, folder)
    return titles.compute_rating_stats(models.staged, models.movies)


def performance_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count movie transitions between weekly performance classes."""
    return titles.compute_class_transitions(Models(spark, folder).weekly)


def theatrical_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each title's history into runs separated by long gaps."""
    return titles.sessionize_title_runs(Models(spark, folder).staged)


def rerelease_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Split each title's revenue into standard showings, reissues and premium formats."""
    return titles.aggregate_revenue_by_showing_type(Models(spark, folder).staged)


def release_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by release and run week."""
    return releases.aggregate_release_weeks(Models(spark, folder).staged)


def opening_and_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each release's opening-week revenue, total revenue and longevity metrics."""
    return releases.compute_longevity_metrics(Models(spark, folder).staged)


def decay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles of revenue retention by run week, relative to the opening week."""
    return releases.compute_retention_curves(release_weeks(spark, folder))


def decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each release's opening revenue and weekly retention rate."""
    return releases.fit_revenue_decay(release_weeks(spark, folder))


def comparable_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Find each release's five nearest neighbours by revenue in the first four weeks."""
    return find_comparable_releases(release_weeks(spark, folder))


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daily revenue outliers relative to the same weekday in adjacent weeks."""
    return releases.find_daily_outliers(Models(spark, folder).staged)


def missing_day_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate short gaps in each release's daily revenue."""
    return releases.interpolate_revenue_gaps(Models(spark, folder).staged)

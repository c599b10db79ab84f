"""Daily demand index, controlling for the mix of releases showing."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.analytics.releases import run_days
from marquee.sources.scratch import materialize

Effect = Callable[[Column], Column]


def _build_effect_lookup(effects: DataFrame, key_col: str) -> Effect:
    """Build a literal lookup of fitted effects. Keys are days or weeks, so few enough to collect."""
    effect_by_key = dict(effects.select(key_col, "effect").collect())
    min_key = min(effect_by_key, default=0)
    max_key = max(effect_by_key, default=0)
    effects_json = json.dumps(
        [effect_by_key.get(key, 0.0) for key in range(min_key, max_key + 1)]
    )
    lookup_array = F.from_json(F.lit(effects_json), "array<double>")
    return lambda key: F.get(lookup_array, key - min_key)


def compute_daily_demand_index(staged: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each day's demand index relative to its month.

    Backfitting models log revenue as the sum of release, run-week and day effects. Each release is
    stored as one row with an array of daily observations, so its effect is computed within the row
    and an iteration shuffles only partial aggregates per week and per day.
    """
    observation = F.struct(
        F.unix_date("revenue_date").alias("day"),
        "run_week",
        F.ln("revenue").alias("level"),
    )
    release_observations = materialize(
        run_days(staged)
        .groupBy("id")
        .agg(F.collect_list(observation).alias("days"))
        .drop("id")
    )

    def subtract_release_effect(week_effect: Effect, day_effect: Effect) -> DataFrame:
        def add_residual(acc: Column, obs: Column) -> Column:
            return (
                acc
                + obs["level"]
                - week_effect(obs["run_week"])
                - day_effect(obs["day"])
            )

        release_effect = F.aggregate("days", F.lit(0.0), add_residual) / F.size("days")
        exploded = release_observations.withColumn("own", release_effect).select(
            "own", F.inline("days")
        )
        return exploded.withColumn("level", F.col("level") - F.col("own"))

    week_effect = day_effect = lambda _: F.lit(0.0)
    residual = F.col("level")
    date = F.date_from_unix_date("day")
    month_mean = F.avg("effect").over(Window.partitionBy(F.trunc(date, "month")))
    for iteration in range(1, iterations + 1):
        residuals = subtract_release_effect(week_effect, day_effect)
        weekly_effects = residuals.groupBy("run_week").agg(
            F.avg(residual - day_effect(F.col("day"))).alias("effect")
        )
        week_effect = _build_effect_lookup(weekly_effects, "run_week")
        daily_effects = (
            residuals.groupBy("day")
            .agg(
                F.count("*").alias("release_count"),
                F.avg(residual - week_effect(F.col("run_week"))).alias("effect"),
            )
            .withColumn("effect", F.col("effect") - month_mean)
        )
        if iteration < iterations:
            day_effect = _build_effect_lookup(daily_effects, "day")
    return daily_effects.select(
        date.alias("revenue_date"),
        "release_count",
        F.exp("effect").alias("market_index"),
    )

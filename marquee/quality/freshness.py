"""Freshness checks based on the time since a table's last load."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import instant
from marquee.operators.ordering import with_global_window

# Warning and error thresholds for the time since the last load.
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def _build_freshness_columns(
    checked_at: Column, warn_after: timedelta, error_after: timedelta
) -> list[Column]:
    age = checked_at - F.col("last_loaded_at")
    status = (
        F.when(age <= F.lit(warn_after), "pass")
        .when(age <= F.lit(error_after), "warn")
        .otherwise("error")
    )
    return [
        checked_at.alias("checked_at"),
        F.col("last_loaded_at"),
        (age.cast("decimal(20,6)").cast("double") / 3600).alias("age_hours"),
        status.alias("status"),
    ]


def check_current_freshness(
    df: DataFrame,
    timestamp_col: str,
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one status row for the latest `timestamp_col`. With no loads, the status is 'error'."""
    last_load = df.agg(F.max(timestamp_col).alias("last_loaded_at"))
    return last_load.select(
        _build_freshness_columns(instant(now), warn_after, error_after)
    )


def build_freshness_history(
    df: DataFrame,
    timestamp_col: str,
    last_check: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Backfill daily freshness results from the day after the first load through `last_check`.

    Each load is assigned to the first check at or after it and forward-filled until the next load.
    This avoids joining each check to all earlier loads.
    """
    time_of_day = F.lit(last_check - datetime.combine(last_check, time()))
    load_date = F.col(timestamp_col).cast("date")
    is_after_check = (
        F.col(timestamp_col) > load_date.cast("timestamp_ntz") + time_of_day
    )
    loads = (
        df.filter(F.col(timestamp_col).isNotNull())
        .groupBy(F.date_add(load_date, is_after_check.cast("int")).alias("seen_on"))
        .agg(
            F.max(timestamp_col).alias("last_loaded_at"),
            F.min(load_date).alias("load_day"),
        )
    )
    start_date = F.when(F.col("position") == 1, F.date_add("load_day", 1)).otherwise(
        F.col("seen_on")
    )
    end_date = F.least(F.date_sub("next", 1), F.lit(last_check.date()))
    checked_at = F.col("day").cast("timestamp_ntz") + time_of_day
    return (
        with_global_window(loads, ["seen_on"], neighbour="seen_on")
        .withColumn(
            "day",
            F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date))),
        )
        .select(_build_freshness_columns(checked_at, warn_after, error_after))
    )

"""Daily and weekend box-office charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import truncate_to_week
from marquee.functions.numbers import safe_divide, total
from marquee.operators.joins import join_skewed
from marquee.operators.ordering import top, with_rank
from marquee.sources.scratch import materialize

_FRIDAY = 4


def rank_daily_top_releases(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top releases with their market share and previous-day position.

    To avoid ranking a full day, the previous position is computed as one plus the number of rows
    that outranked the release.
    """
    positive_revenue = materialize(
        staged.filter(F.col("revenue") > 0).select(
            "revenue_date", "id", "original_title", "revenue"
        )
    )
    chart = materialize(
        top(positive_revenue, [F.desc("revenue"), "id"], limit, ["revenue_date"])
    )
    market_totals = positive_revenue.groupBy("revenue_date").agg(
        total("revenue").alias("market")
    )

    previous_day = positive_revenue.select(
        F.date_add("revenue_date", 1).alias("revenue_date"), "id", "revenue"
    )
    charted_previous_day = materialize(
        previous_day.join(chart, ["revenue_date", "id"], "left_semi")
    )
    competitors = previous_day.toDF("revenue_date", "rival", "rival_revenue")
    ranks_at_or_above = (F.col("rival_revenue") > F.col("revenue")) | (
        (F.col("rival_revenue") == F.col("revenue")) & (F.col("rival") <= F.col("id"))
    )
    previous_positions = (
        join_skewed(competitors, charted_previous_day, ["revenue_date"])
        .filter(ranks_at_or_above)
        .groupBy("revenue_date", "id")
        .agg(F.count("*").alias("previous_position"))
    )
    return (
        chart.join(market_totals, "revenue_date")
        .join(previous_positions, ["revenue_date", "id"], "left")
        .withColumn("share", safe_divide("revenue", "market"))
        .select(
            "revenue_date",
            "position",
            *positive_revenue.columns[1:],
            "share",
            "previous_position",
        )
    )


def rank_weekend_releases(staged: DataFrame) -> DataFrame:
    """Rank all releases by Friday-to-Sunday revenue, with the change from the previous weekend."""
    day = F.col("revenue_date")
    release_window = Window.partitionBy("id").orderBy("weekend_start")
    is_consecutive = (
        F.datediff("weekend_start", F.lag("weekend_start").over(release_window)) == 7
    )
    change = (
        safe_divide("weekend_revenue", F.lag("weekend_revenue").over(release_window))
        - 1
    )
    weekends = (
        staged.filter((F.col("revenue") > 0) & (F.weekday(day) >= _FRIDAY))
        .groupBy(
            F.date_add(truncate_to_week(day), _FRIDAY).alias("weekend_start"), "id"
        )
        .agg(
            total("revenue").alias("weekend_revenue"),
            F.max("theaters").alias("theaters"),
        )
    )
    weekend_metrics = weekends.withColumns(
        {
            "weekend_number": F.row_number().over(release_window),
            "change": F.when(is_consecutive, change),
        }
    )
    return with_rank(
        materialize(weekend_metrics), ["weekend_start"], "weekend_revenue"
    ).select(
        *weekends.columns, F.col("rank").alias("chart_rank"), "weekend_number", "change"
    )

"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import safe_divide
from marquee.plans.staging import has_key

# 2^14 registers give a standard error below one percent.
_REGISTER_BITS = 14
# The reciprocal of a quantile's maximum relative rank error.
_QUANTILE_ACCURACY = 2_000


def release_sketches(raw: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of release ids per distributor and year."""
    return (
        raw.filter(has_key() & F.col("distributor").isNotNull())
        .groupBy("distributor", F.year("revenue_date").alias("year"), "id")
        .count()
        .groupBy("distributor", "year")
        .agg(
            F.sum("count").alias("row_count"),
            # Hash the id first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("id"), _REGISTER_BITS).alias("releases"),
        )
    )


def estimate_distinct_releases(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct releases at each level of the distributor/year cube."""
    levels = F.lit(["distributor_year", "distributor", "year", "all"])
    estimates = sketches.cube("distributor", "year").agg(
        levels[F.grouping_id().cast("int")].alias("level"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("releases")).alias("release_estimate"),
    )
    return estimates.select("level", *estimates.drop("level").columns)


def estimate_theater_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate quantiles of daily revenue per theater by distributor.

    The row with a null distributor is the rollup for the whole market.
    """
    valid_rows = staged.filter(F.col("theaters") > 0).dropna(
        subset=["revenue", "distributor"]
    )
    quantiles = F.percentile_approx(
        safe_divide("revenue", "theaters"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return valid_rows.rollup("distributor").agg(
        F.count("*").alias("row_count"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ],
    )

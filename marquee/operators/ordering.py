"""Skew-tolerant row numbers, lag/lead values and quantiles.

A window function processes each group in a single task, which adaptive query execution cannot
split. Groups that may be too large for one task are range-partitioned into blocks instead. Each
block is processed independently, then adjusted using a one-row-per-block summary of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_null_safe
from marquee.sources.scratch import materialize

# Groups with more rows than this are split across multiple tasks.
SKEW_THRESHOLD = 100_000

_ROWS_PER_PARTITION = 1_000_000

Order = Sequence[Column | str]


def top(
    df: DataFrame, order_by: Order, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows, overall or per group, with a 1-based `position`.

    Spark applies the limit per task and group before the shuffle.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort a materialized DataFrame so its layout depends only on its values.

    Random sampling is seeded per partition, so a seed only reproduces a model if the layout is fixed.
    """
    num_partitions = 4 + df.count() // _ROWS_PER_PARTITION
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def _add_local_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    neighbour: str | None,
    weight: str | None,
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    if weight:
        position = F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
    else:
        position = F.row_number().over(window).cast("long")
    columns = {"position": position}
    if neighbour:
        columns["previous"] = F.lag(neighbour).over(window)
        columns["next"] = F.lead(neighbour).over(window)
    return df.withColumns(columns)


def with_global_window(
    df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str] = (),
    neighbour: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute window columns over a whole table or large groups. `order_by` must have no ties.

    Adds `position`, the row number or the inclusive running sum of `weight`, and `group_size`, the
    group's final `position`. If a `neighbour` column is given, also adds its lag and lead values as
    `previous` and `next`.
    """
    keyed_df = df.withColumn("_group", F.struct(F.lit(True).alias("all"), *group_cols))
    blocks_df = materialize(
        keyed_df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    block_key = ["_group", "_block"]
    value = F.col(neighbour) if neighbour else F.lit(0)
    block_summary_df = blocks_df.groupBy(*block_key).agg(
        F.sum(weight or F.lit(1)).alias("size"),
        F.min("_row").alias("_first_row"),
        F.max("_row").alias("_last_row"),
        F.min_by(value, "_row").alias("head"),
        F.max_by(value, "_row").alias("tail"),
    )
    cross_block_window = Window.partitionBy("_group").orderBy("_block")
    boundaries_df = block_summary_df.select(
        *block_key,
        "_first_row",
        "_last_row",
        (F.sum("size").over(cross_block_window) - F.col("size")).alias("_before"),
        F.sum("size").over(Window.partitionBy("_group")).alias("group_size"),
        F.lag("tail").over(cross_block_window).alias("_previous"),
        F.lead("head").over(cross_block_window).alias("_next"),
    )
    adjusted_cols = {"position": F.col("position") + F.col("_before")}
    if neighbour:
        for name, boundary_col in (("previous", "_first_row"), ("next", "_last_row")):
            is_boundary = F.col("_row") == F.col(boundary_col)
            adjusted_cols[name] = F.when(is_boundary, F.col(f"_{name}")).otherwise(
                F.col(name)
            )
    return (
        _add_local_window_columns(blocks_df, block_key, ["_row"], neighbour, weight)
        .join(boundaries_df, block_key, "left")
        .withColumns(adjusted_cols)
        .select(*df.columns, *adjusted_cols, "group_size")
    )


def find_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], above: int = SKEW_THRESHOLD
) -> DataFrame | None:
    """Return the keys of groups with more than `above` rows, or None if there are none."""
    skewed_keys_df = materialize(
        df.groupBy(*group_cols).count().filter(F.col("count") > above).drop("count")
    )
    return None if skewed_keys_df.isEmpty() else skewed_keys_df


def with_series_window(
    df: DataFrame,
    series_cols: Sequence[str],
    order_by: Order,
    neighbour: str,
    skewed_keys_df: DataFrame | None,
) -> DataFrame:
    """Add `position`, `previous` and `next` per series, as defined in `with_global_window`.

    Intended for many series of which few are skewed. `skewed_keys_df` identifies those by some or
    all of `series_cols`. The rest use a regular window, which needs only one shuffle.
    """
    if skewed_keys_df is None:
        return _add_local_window_columns(df, series_cols, order_by, neighbour, None)
    non_skewed_df = join_null_safe(
        df, skewed_keys_df, skewed_keys_df.columns, "left_anti"
    )
    skewed_df = join_null_safe(df, skewed_keys_df, skewed_keys_df.columns, "left_semi")
    return _add_local_window_columns(
        non_skewed_df, series_cols, order_by, neighbour, None
    ).unionByName(
        with_global_window(skewed_df, order_by, series_cols, neighbour).drop(
            "group_size"
        )
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with a greater, non-null `value_col`."""
    counts_df = df.groupBy(*group_cols, value_col).count()
    ranks_df = with_global_window(
        counts_df, [F.desc(value_col)], group_cols, weight="count"
    ).select(
        *group_cols, value_col, (F.col("position") - F.col("count") + 1).alias("rank")
    )
    return join_null_safe(df, ranks_df, [*group_cols, value_col], "left")


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, few_values: bool = False
) -> DataFrame:
    """Return cumulative row counts per group and value, as input for `quantile` and `median`.

    Set `few_values` if each group's distinct values are known to fit in one task.
    """
    counts_df = df.groupBy(*group_cols, value_col).count()
    if not few_values:
        return with_global_window(counts_df, [value_col], group_cols, weight="count")
    group_size = F.sum("count").over(Window.partitionBy(*group_cols))
    return _add_local_window_columns(
        counts_df, group_cols, [value_col], None, "count"
    ).withColumn("group_size", group_size)


def quantile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over `compute_cumulative_counts` output."""
    return F.min(
        F.when(
            F.col("position") * 100 >= F.col("group_size") * percent, F.col(value_col)
        )
    )


def median(value_col: str) -> Column:
    """Return the median as an aggregate over `compute_cumulative_counts` output.

    For an even row count, this is the mean of the two middle values.
    """
    upper_median = F.min(
        F.when(F.col("position") * 2 > F.col("group_size"), F.col(value_col))
    )
    return (quantile(value_col, 50) + upper_median).cast("double") / 2

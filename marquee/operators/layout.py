"""Partitioning and sorting helpers that reduce shuffle size and avoid downstream shuffles."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import with_column_no_pushdown

# Rows a task can sort in memory. Partitions shrink toward _MIN_ROWS_PER_TASK to use idle cores.
ROWS_PER_TASK = 750_000
_MIN_ROWS_PER_TASK = 10_000


def sort_for_compression(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort within partitions before a shuffle, since compression only exploits nearby repeats."""
    # The optimizer eliminates a sort that immediately precedes a shuffle.
    return with_column_no_pushdown(
        df.sortWithinPartitions(*sort_cols), "_sorted", F.lit(0)
    ).drop("_sorted")


def rebalance_by_group(df: DataFrame, group_col: Column) -> DataFrame:
    """Rebalance by shuffle size, keeping a small group in one partition and splitting large ones."""
    return df.withColumn("_group", group_col).hint("rebalance", "_group").drop("_group")


def repartition_by_group_size(
    df: DataFrame, group_col: Column, group_sizes: Mapping[int, int], key_col: str
) -> DataFrame:
    """Evenly repartition a few integer-keyed groups of known size, adding a `task` partition ID.

    Small groups share a partition and large ones span several, so writing by group produces few
    files. Within a group, rows with the same `key_col` are colocated, and grouping by `task`
    requires no further shuffle.
    """
    total_rows = max(sum(group_sizes.values()), 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(total_rows / ROWS_PER_TASK),
        min(num_cores, ceil(total_rows / _MIN_ROWS_PER_TASK)),
    )
    group_ids, counts = zip(*sorted(group_sizes.items()) or [(0, 1)], strict=True)
    spans = zip(group_ids, accumulate(counts, initial=0), counts, strict=False)
    entries_sql = ", ".join(
        f"{group_id}, array({start}L, {count}L)" for group_id, start, count in spans
    )
    span = F.expr(f"map({entries_sql})")[group_col]
    position = F.zeroifnull(span[0] + F.pmod(F.xxhash64(key_col), span[1]))
    sorted_df = sort_for_compression(df.withColumn("task", position), "task")
    partition_id = (F.col("task") * num_partitions / total_rows).cast("int")
    return sorted_df.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )

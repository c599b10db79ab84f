"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from
a shuffle and nothing downstream relies on the join's partitioning. This excludes the most common
case, joining a table to its own per-key aggregates. A null-safe join is partitioned by expressions
that no upstream or downstream aggregate shares, so Spark can always split it, or broadcast a side
that is below the size threshold.

Use a left join even when every row has a match. With an inner join, the planner may broadcast the
main table instead of the lookup table if good compression makes it appear smaller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized table of short keys and, if small, broadcast it to avoid a shuffle."""
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on columns with the same names."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant equi-join on columns with the same names. Null keys never match."""
    for name in on:
        lookup_df = lookup_df.filter(F.col(name).isNotNull())
    return join_null_safe(df, lookup_df, on, how)


def semi_join_skewed(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key exists in `right_df`. Both sides may be skewed."""
    return join_skewed(
        left_df, right_df.select(*key_cols).distinct(), key_cols, "left_semi"
    )


def semi_join_in_time_range(
    df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Apply `semi_join_skewed` to a table with a long history and a materialized batch.

    The key must determine `time_col`. The batch's time range is pushed down to the scan, which
    skips the rest of the history.
    """
    return semi_join_skewed(
        filter_to_batch_time_range(df, batch_df, time_col), batch_df, key_cols
    )


def filter_to_batch_time_range(
    df: DataFrame, batch_df: DataFrame, time_col: str
) -> DataFrame:
    """Filter `df` to the inclusive `time_col` range of a materialized batch."""
    min_time, max_time = batch_df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    time_type = df.schema[time_col].dataType
    in_range = F.col(time_col).between(
        F.lit(min_time).cast(time_type), F.lit(max_time).cast(time_type)
    )
    return df.filter(in_range)

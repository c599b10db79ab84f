"""Deduplicate, upsert and diff keyed tables. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_null_safe


def latest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the row with the greatest `order_cols` tuple for each key, with nulls ranked lowest.

    Uses an aggregate instead of a window so that each task reduces to one row per key before the
    shuffle. `extra_aggs` are additional aggregates computed over all rows of each key.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_winner"), *extra_aggs
    )
    return latest_df.select("*", "_winner.*").drop("_winner")


def upsert_by_key(
    current_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `batch_df`, which must have one row per key, into `current_df`."""
    unchanged_df = join_null_safe(
        current_df, batch_df.select(*key_cols), key_cols, "left_anti"
    )
    return unchanged_df.unionByName(batch_df.select(current_df.columns))


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two keyed tables, comparing the columns of `new_df`.

    `change` is 'inserted', 'updated' or 'deleted'. Only deleted rows contain the old values.
    """
    row_struct = F.struct(*new_df.columns)
    before_df = old_df.select(row_struct.alias("before"))
    after_df = new_df.select(row_struct.alias("after"))
    join_conditions = [
        F.col("before")[name].eqNullSafe(F.col("after")[name]) for name in key_cols
    ]
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before_df.join(after_df, join_conditions, "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(F.coalesce("after", "before").alias("row"), change_type.alias("change"))
        .select("row.*", "change")
    )


def apply_diff(
    current_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply the changes returned by `diff_by_key` to `current_df`."""
    unchanged_df = join_null_safe(
        current_df, changes_df.select(*key_cols), key_cols, "left_anti"
    )
    return unchanged_df.unionByName(
        changes_df.filter(F.col("change") != "deleted").select(current_df.columns)
    )

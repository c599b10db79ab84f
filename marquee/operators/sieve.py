"""Bloom filter joins that match a small fraction of a large table without shuffling the rest.

When the keys are too large to broadcast, a regular semi or anti join shuffles and sorts the whole
table. These operators broadcast a bounded-size Bloom filter instead, so only candidate rows reach
the exact join. Both sides are read more than once, so they should be stored or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import with_column_no_pushdown
from marquee.operators.joins import join_null_safe, join_skewed, semi_join_skewed
from marquee.sources.scratch import materialize

# Up to this many keys are broadcast directly, without a Bloom filter.
FEW_KEYS = 10_000

# The Bloom filter is a table of 64-bit words. Each key sets four bits in one word.
_KEYS_PER_WORD = 6
_MAX_WORDS = 2**21
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))" for n in range(4)
)


def _add_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, num_keys: int
) -> DataFrame:
    """Add `_passes`: true for every row whose key is in `keys_df`, plus a few false positives."""
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = F.pmod(
        F.shiftright("_digest", 24), min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    )
    bit_mask = F.expr(_BIT_MASK_SQL)
    bloom_filter_df = (
        keys_df.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_set"))
    )
    return (
        with_column_no_pushdown(df, "_digest", key_hash)
        .join(F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left")
        .withColumn("_passes", F.zeroifnull("_set").bitwiseAND(bit_mask) == bit_mask)
        .drop("_digest", "_word", "_set")
    )


def bloom_semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`. Null keys never match."""
    keys_df = other_df.select(*join_keys)
    num_keys = keys_df.count()
    if num_keys <= FEW_KEYS:
        return join_skewed(df, F.broadcast(keys_df), join_keys, "left_semi")
    return semi_join_skewed(
        _add_bloom_filter_flag(df, keys_df, num_keys).filter("_passes").drop("_passes"),
        keys_df,
        join_keys,
    )


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, using null-safe equality."""
    keys_df = other_df.select(*join_keys)
    num_keys = keys_df.count()
    if num_keys <= FEW_KEYS:
        return join_null_safe(df, F.broadcast(keys_df), join_keys, "left_anti")
    flagged_df = _add_bloom_filter_flag(df, keys_df, num_keys)
    false_positives_df = join_null_safe(
        flagged_df.filter("_passes"), keys_df, join_keys, "left_anti"
    )
    return flagged_df.filter("NOT _passes").union(false_positives_df).drop("_passes")


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on `columns` (null-safe), plus a few false positives.

    Only a 64-bit hash of each row is shuffled. The caller must do the exact comparison.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return (
        _add_bloom_filter_flag(
            hashed_df, duplicate_hashes_df, duplicate_hashes_df.count()
        )
        .filter("_passes")
        .drop("_hash", "_passes")
    )


def count_duplicate_rows(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count duplicates per group as `surplus`: total rows minus rows distinct on `columns`.

    Groups missing from the result have no duplicates.
    """
    counts_df = (
        find_duplicate_candidates(df, [*group_cols, *columns])
        .groupBy(*group_cols, *columns)
        .count()
    )
    return counts_df.groupBy(*group_cols).agg(
        F.sum(F.col("count") - 1).alias("surplus")
    )

"""Exact similarity join for strings within an edit distance of two.

When a string is split into segments, two edits affect at most two of them. Each string is indexed
under one blocking key per pair of omitted segments, so any match shares at least one key. The
number of keys is independent of string length.

Strings that differ only in the omitted segments share a bucket. Skewed buckets are split
recursively on those segments, which avoids both truncating them and comparing all their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import find_skewed_groups
from marquee.sources.scratch import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = 6
_OMITTED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))

# Length changes, in characters, that the edits can cause in each of the two omitted segments.
_ZERO_LENGTH_DELTAS = [(0, 0)]
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
]


def _explode_pairs(
    pairs: Sequence[tuple[int, int]], first_col: str, second_col: str
) -> Column:
    structs_sql = ", ".join(
        f"named_struct('{first_col}', {a}, '{second_col}', {b})" for a, b in pairs
    )
    return F.inline(F.expr(f"array({structs_sql})"))


def _split_buckets(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Split each `bucket` on all but two segments of `rest`; the omitted two become `rest`."""
    remainder = F.col("rest")
    delta_a = F.col("growth_a")
    delta_b = F.col("growth_b")
    length = F.col("length")

    def get_offset(segment: Column) -> Column:
        return (length * segment / _NUM_SEGMENTS).cast("int")

    def get_slice(start: Column, end: Column) -> Column:
        return F.substring(remainder, start + 1, end - start)

    a_start = get_offset(F.col("a"))
    a_end = get_offset(F.col("a") + 1) + delta_a
    b_start = get_offset(F.col("b")) + delta_a
    b_end = get_offset(F.col("b") + 1) + delta_a + delta_b
    key_parts = [
        get_slice(F.lit(0), a_start),
        get_slice(a_end, b_start),
        F.substr(remainder, b_end + 1),
    ]
    return (
        df.select("*", _explode_pairs(length_deltas, "growth_a", "growth_b"))
        .withColumn("length", F.length(remainder) - delta_a - delta_b)
        .filter(length >= 0)
        .select("*", _explode_pairs(_OMITTED_SEGMENT_PAIRS, "a", "b"))
        .filter((a_end >= a_start) & (b_end >= b_start))
        .select(
            "text",
            F.xxhash64("bucket", length, "a", "b", *key_parts).alias("bucket"),
            F.concat(get_slice(a_start, a_end), get_slice(b_start, b_end)).alias(
                "rest"
            ),
        )
    )


def edit_distance_join(
    query_df: DataFrame, reference_df: DataFrame, skew_threshold: int = 256
) -> DataFrame:
    """Return all string pairs within `MAX_EDITS` as `sought`, `known` and `distance` columns.

    Both inputs must have a single string column. `query_df` (the `sought` side) generates more
    blocking keys, so it should be the smaller input.
    """

    def init_buckets(df: DataFrame) -> DataFrame:
        distinct_df = materialize(df.toDF("text").dropna().distinct())
        return distinct_df.withColumns(
            {"bucket": F.lit(0).cast("long"), "rest": F.col("text")}
        )

    def join_on_bucket(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        # Prevent a broadcast: the planner's size estimates ignore the exploded blocking keys.
        lookup_df = index_df.select("bucket", F.col("text").alias("known")).hint(
            "merge"
        )
        return probe_df.select("bucket", F.col("text").alias("sought")).join(
            lookup_df, "bucket"
        )

    probe_df, index_df = init_buckets(query_df), init_buckets(reference_df)
    candidate_dfs = []
    while True:
        probe_df, index_df = _split_buckets(probe_df, _LENGTH_DELTAS), _split_buckets(
            index_df, _ZERO_LENGTH_DELTAS
        )
        # Strings that differ in at most two positions all match, so splitting cannot separate them.
        splittable_df = index_df.filter(F.length("rest") > MAX_EDITS)
        skewed_df = find_skewed_groups(splittable_df, ["bucket"], skew_threshold)
        if skewed_df is None:
            candidate_dfs.append(join_on_bucket(probe_df, index_df))
            break
        candidate_dfs.append(
            join_on_bucket(probe_df, index_df.join(skewed_df, "bucket", "left_anti"))
        )
        probe_df = materialize(
            probe_df.join(skewed_df, "bucket", "left_semi").distinct()
        )
        index_df = materialize(index_df.join(skewed_df, "bucket", "left_semi"))

    return (
        reduce(DataFrame.union, candidate_dfs)
        .select("sought", "known")
        .distinct()
        .withColumn("distance", F.levenshtein("sought", "known", MAX_EDITS))
        .filter(F.col("distance").between(0, MAX_EDITS))
    )

"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import keyed, ordering
from marquee.operators.components import component_roots
from marquee.operators.edit_distance import edit_distance_join
from marquee.operators.joins import join_skewed
from marquee.operators.neighbours import find_nearest_neighbours
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows
from tests.rows import make_df


@pytest.fixture(scope="module")
def events(spark):
    """Skewed rows with a hot key, a null key and many small groups, including tied and null values."""
    rng = random.Random(3)
    groups = ["hot"] * 200 + [None] * 80 + [f"g{rng.randrange(60)}" for _ in range(200)]
    rng.shuffle(groups)
    rows = [
        (group, step, rng.choice([None, *range(9)]))
        for step, group in enumerate(groups)
    ]
    return make_df(spark, rows, "g string, step int, v int")


def _apply_reference_window(df, *partition_columns):
    window = Window.partitionBy(*partition_columns).orderBy(F.desc("step"))
    return df.select(
        "*",
        F.row_number().over(window),
        F.lag("v").over(window),
        F.lead("v").over(window),
    )


@pytest.mark.parametrize("group", [[], ["g"]])
def test_global_window_matches_native_window(many_blocks, events, group):
    result_df = ordering.with_global_window(
        events, [F.desc("step")], group, neighbour="v"
    )
    assert_same_rows(
        result_df.drop("group_size"), _apply_reference_window(events, *group)
    )


def test_series_window_matches_native_window_with_skewed_groups(many_blocks, events):
    assert ordering.find_skewed_groups(events, ["g"], above=200) is None
    skewed_groups_df = ordering.find_skewed_groups(events, ["g"], above=50)
    assert_same_rows(skewed_groups_df, [("hot",), (None,)])
    result_df = ordering.with_series_window(
        events, ["g"], [F.desc("step")], "v", skewed_groups_df
    )
    assert_same_rows(result_df, _apply_reference_window(events, "g"))


def test_ties_share_a_rank(many_blocks, events):
    non_null_df = events.dropna(subset=["v"])
    expected_df = non_null_df.select(
        "*", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v")))
    )
    assert_same_rows(ordering.with_rank(non_null_df, ["g"], "v"), expected_df)


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_are_exact(many_blocks, events, few_values):
    non_null_df = events.dropna(subset=["v"])
    groups = non_null_df.groupBy("g").agg(F.sort_array(F.collect_list("v"))).collect()
    expected = [
        (g, v[math.ceil(len(v) / 4) - 1], float(statistics.median(v)))
        for g, v in groups
    ]
    counts_df = ordering.compute_cumulative_counts(non_null_df, ["g"], "v", few_values)
    result_df = counts_df.groupBy("g").agg(
        ordering.quantile("v", 25), ordering.median("v")
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_native_join(events, how):
    lookup_df = events.groupBy("g").count().where(F.col("count") > 3)
    assert_same_rows(
        join_skewed(events, lookup_df, ["g"], how), events.join(lookup_df, "g", how)
    )


def test_latest_ranks_null_lowest(spark):
    rows = [(None, 1, None), (None, 1, ""), (None, 0, "z"), ("k", None, "a")]
    latest_df = keyed.latest(
        make_df(spark, rows, "k string, t int, v string"), ["k"], ["t", "v"]
    )
    assert_same_rows(latest_df, [(None, 1, ""), ("k", None, "a")])


def test_applying_diff_reproduces_new_table_and_is_idempotent(spark):
    old_df = make_df(
        spark, [("a", 1), ("b", None), ("c", 3), (None, 4)], "k string, v int"
    )
    new_df = make_df(
        spark, [("b", None), ("c", None), (None, 5), ("d", None)], "k string, v int"
    )
    changes_df = keyed.diff_by_key(old_df, new_df, ["k"])
    updates = [("c", None, "updated"), (None, 5, "updated")]
    assert_same_rows(
        changes_df, [("a", 1, "deleted"), *updates, ("d", None, "inserted")]
    )
    assert_same_rows(keyed.apply_diff(old_df, changes_df, ["k"]), new_df)
    assert_same_rows(keyed.apply_diff(new_df, changes_df, ["k"]), new_df)


def test_connected_components_handle_long_chains_hubs_and_loops(spark):
    chain = list(range(300))
    random.Random(4).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, n) for n in range(1000, 1400)),
    ]
    edges += [(2000, 2000), (2001, None), (3001, 3000), (3000, 3001)]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1400), 1500]
    ]
    roots_df = component_roots(make_df(spark, edges, "a int, b int"))
    assert_same_rows(roots_df, [*expected, (3001, 3000)])


@pytest.mark.parametrize("crowded_above", [256, 3])
def test_edit_distance_join_finds_all_pairs(spark, crowded_above):
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            suffix = text[position + rng.randint(0, 1) :]
            text = text[:position] + rng.choice(["", "a", "b", " ", "é", "🎈"]) + suffix
        return text

    base_texts = ["", "ab", "abab ba", "escape to the long and winding harbor"]
    shared_prefix_texts = [
        f"a long beginning that all of them share {n}" for n in range(90, 130)
    ]
    query_texts = {
        apply_random_edits(base) for base in base_texts * 25 + shared_prefix_texts
    }
    reference_texts = {apply_random_edits(base) for base in base_texts * 25} | set(
        shared_prefix_texts
    )
    expected = [
        (q, r, d)
        for q in query_texts
        for r in reference_texts
        if (d := edit_distance(q, r, 2)) <= 2
    ]
    join_inputs = [
        make_df(spark, [(t,) for t in [*texts, None]], "t string")
        for texts in (query_texts, reference_texts)
    ]
    assert_same_rows(edit_distance_join(*join_inputs, crowded_above), expected)


@pytest.mark.parametrize("size", [1, 3, 3000])
def test_nearest_neighbours_with_one_third_duplicate_points(spark, many_blocks, size):
    points = np.random.default_rng(6).normal(size=(size, 3))
    points[: size // 3] = 0.5
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = make_df(spark, rows, "id int, x double, y double, z double")
    result = find_nearest_neighbours(
        points_df, ["x", "y", "z"], radius=10, count=5
    ).toPandas()

    k = min(5, size - 1)
    assert len(result) == len(result[["id", "neighbour"]].drop_duplicates()) == size * k
    if k:
        distances = np.linalg.norm(points[:, None] - points[None], axis=2)
        np.fill_diagonal(distances, np.inf)
        assert np.allclose(
            result["distance"], distances[result["id"], result["neighbour"]]
        )
        kth_distance = np.sort(distances, axis=1)[result["id"], k - 1]
        assert (result["distance"] <= kth_distance + 1e-12).mean() >= 0.9

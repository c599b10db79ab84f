"""Test ProbMinHash against exact probability Jaccard, and duplicate groups against brute force."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import near_duplicates
from marquee.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from marquee.llm.probminhash import WeightedShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    label_components,
    make_text,
    make_dirty_documents,
)


def weights(text):
    words = (text or "").lower().encode().split()
    shingles = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
    return {
        shingle: 1 + math.log(count)
        for shingle, count in Counter(shingles).items()
        if shingle
    }


def similarity(x, y):
    keys = list(x.keys() | y.keys())
    xs, ys = (
        np.array([weight_map.get(key, 0) for key in keys]) for weight_map in (x, y)
    )
    return sum(
        1 / np.maximum(xs / x[key], ys / y[key]).sum() for key in x.keys() & y.keys()
    )


@pytest.fixture(scope="module")
def variants():
    base = make_text(1, 60)
    suffix = f" {make_text(2, 8)}"
    return [
        base,
        base + suffix * 30,
        base + suffix * 2,
        replace_words(base, 3, 2),
        suffix * 9,
        "a b",
    ]


def test_similarity_is_exact_and_within_upper_bound(variants):
    shingle_sets = WeightedShingleSets.of(pa.array(variants), 5)
    upper_bounds = shingle_sets.similarity_ceilings()
    for i, j in itertools.combinations(range(len(variants)), 2):
        expected = similarity(weights(variants[i]), weights(variants[j]))
        assert shingle_sets.similarity(i, j) == pytest.approx(expected)
        assert upper_bounds[i, j] >= expected - 1e-5


def test_signature_collision_rate_approximates_similarity(variants):
    shingle_sets = WeightedShingleSets.of(pa.array(variants), 5)
    signatures = shingle_sets.signatures(8192)
    for i, j in itertools.combinations(range(len(variants)), 2):
        collision_rate = np.mean(signatures[i] == signatures[j])
        assert collision_rate == pytest.approx(shingle_sets.similarity(i, j), abs=0.02)


def test_signatures_are_independent_of_batching(variants):
    batched = WeightedShingleSets.of(pa.array(variants), 5).signatures(64)
    unbatched = [
        WeightedShingleSets.of(pa.array([text]), 5).signatures(64)[0]
        for text in variants
    ]
    assert (batched == unbatched).all()


@pytest.mark.parametrize("tile_bytes", [2**20, 8192])
def test_groups_match_brute_force(spark, tile_bytes):
    base = make_text(1, 120)
    passage = make_text(2, 100)
    edit_chain = itertools.accumulate(
        range(8),
        lambda text, seed: replace_words(text, seed, 2),
        initial=make_text(3, 120),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_words(base, seed, 1 + seed % 4) for seed in range(40)),
        *(f"{passage} {make_text(100 + seed, 6 + seed)}" for seed in range(30)),
        *edit_chain,
        *(make_text(200 + seed, 50) for seed in range(5)),
        *["X", base.upper(), make_text(4, 30), make_text(4, 30)],
    ]
    shingle_sets = list(map(weights, texts))
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(texts)), 2)
        if shingle_sets[i] == shingle_sets[j]
        or similarity(shingle_sets[i], shingle_sets[j]) >= 0.8 - 1e-9
    ]
    roots = label_components(len(texts), edges)
    groups_df = near_duplicate_groups(
        make_dirty_documents(spark, texts), tile_bytes=tile_bytes
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (i, r, i == r) for i, r in enumerate(roots)
    ]


def test_outlier_in_large_candidate_group_still_matches_duplicate_in_small_group(spark):
    texts = [f"{make_text(1, 100)} {make_text(10 + seed, 100)}" for seed in range(6)]
    docs_df = documents(spark, [*texts, replace_words(texts[0], 1, 1)]).select(
        "doc_id", "text"
    )
    members = [*((100, i, i) for i in range(6)), (101, 0, 0), (101, 6, 6)]
    candidates_df = spark.createDataFrame(
        members, "leader long, doc_id long, component long"
    )
    tiles = near_duplicates._build_comparison_tiles(
        candidates_df, docs_df, 0.8, 5, tile_bytes=8192
    )
    assert list(
        map(sorted, near_duplicates._find_spanning_edges(tiles, 0.8, 5).collect())
    ) == [[0, 6]]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = make_dirty_documents(
        spark,
        [make_text(1, 200), replace_words(make_text(1, 200), 1, 1), make_text(2, 200)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

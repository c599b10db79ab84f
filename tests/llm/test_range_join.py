"""Test the range join against the full pairwise cosine similarity matrix."""

import numpy as np
import pytest

from marquee.llm.range_join import near_duplicate_vectors
from tests.llm.corpus import label_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    "width, noise, least_cosine", [(3, 1.0, 0.99), (64, 0.33, 0.9)]
)
def test_near_duplicate_vectors_match_brute_force(spark, width, noise, least_cosine):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width))[np.minimum(rng.integers(60, size=500), 39)]
    points = (centroids + noise * rng.normal(size=centroids.shape)).astype(np.float32)
    points = np.concatenate([points, points[[7] * 50], 3 * points[:5]]).astype(float)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= least_cosine) & ~np.eye(
        len(points), dtype=bool
    )
    roots = label_components(len(points), np.argwhere(adjacency).tolist())

    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    result_df = near_duplicate_vectors(
        vectors_df, least_cosine, cell_rows=20, most_pivots=12
    )
    expected = [
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(roots)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
    ] * 2
    valid_rows = [(20, [1e30, 1e30]), (21, [1e-30, 1e-30]), (22, [1.0, 1.0, 0.0])]
    rows = [*enumerate(invalid_vectors), *valid_rows, valid_rows[0], (None, [1.0, 1.0])]
    result_df = near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()

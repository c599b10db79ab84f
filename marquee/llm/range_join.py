"""Find near-duplicate embeddings with an exact range join in a metric space.

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned
to the Voronoi cell of its nearest pivot (its home cell). By the triangle inequality, it can have a
neighbour in another cell only if it lies within the radius of their boundary, so only then is it
replicated there (`is_guest`). Replication goes in one direction for each pair of cells, so each
candidate pair is compared exactly once and cells are joined independently. See Das Sarma, He and
Chaudhuri, "ClusterJoin" (2014).

Pruning depends on the data: clustered vectors are rarely replicated, while uniformly distributed
high-dimensional vectors lie near every boundary, which makes the join quadratic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from marquee.llm.tables import deduplicate_by_id
from marquee.llm.tasks import Columns, map_blocks, map_groups
from marquee.operators.components import component_roots
from marquee.operators.joins import broadcast_if_small, join_skewed
from marquee.sources.scratch import frees_scratch, materialize

_SAMPLE_PER_PIVOT = 16
_PIVOT_PASSES = 4
_PRODUCT_CELLS = 2**20
# Floating-point tolerances for the boundary test and the single-precision tile prefilter.
_BOUNDARY_SLACK, _SINGLE_SLACK = 1e-7, 1e-3
_IS_VALID_EMBEDDING = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""


@frees_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    cell_rows: int = 4096,
    most_pivots: int = 2048,
) -> DataFrame:
    """Link all `embedding`s whose double-precision cosine similarity is at least `least_cosine`.

    Returns each `vec_id` with `n_links` (the number of other rows it matches), `component_id` (the
    smallest id in its connected component) and `kept` (whether that id is its own). Null, empty and
    zero vectors, and those with null or non-finite elements, match nothing. Vectors of different
    dimensions never match. Ids are deduplicated with `deduplicate_by_id`, other columns are
    ignored, and empty input produces an empty result.

    Identical vectors are collapsed before the join. One pivot is used per `cell_rows` distinct
    vectors, up to `most_pivots`, and oversized cells are joined in tiles. Neither setting affects
    the result.
    """
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    valid_vectors = deduplicated.filter(_IS_VALID_EMBEDDING)
    points = materialize(
        valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("n")
        )
    )
    pivots = _select_pivots(points, min(points.count() // cell_rows + 1, most_pivots))
    assignments = materialize(
        _assign_cells(points, pivots, math.sqrt(2 - 2 * least_cosine))
    )
    matches = materialize(
        _join_tiles(_build_comparison_tiles(assignments, 2 * cell_rows), least_cosine)
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    roots = broadcast_if_small(component_roots(matches.select("node", "label")))
    duplicates = join_skewed(valid_vectors, points.filter("n > 1"), ["embedding"]).drop(
        "embedding"
    )
    nodes = deduplicated.join(duplicates, "vec_id", "left").withColumn(
        "node", F.coalesce("node", "vec_id")
    )
    component_id = F.coalesce("root", "node").cast("long")
    nodes_with_degrees = join_skewed(nodes, degrees, ["node"], "left")
    return join_skewed(nodes_with_degrees, roots, ["node"], "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("n") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _normalize_embeddings(embeddings: pa.Array, min_dim: int = 1) -> np.ndarray:
    """Return L2-normalized vectors, zero-padded to a common dimension of at least `min_dim`."""
    values, lengths = flatten_list_array(embeddings)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(points: DataFrame, num_pivots: int) -> np.ndarray:
    """Select pivots from a bounded sample and refine them with a few k-means iterations."""
    sampled_points = points.orderBy(F.xxhash64("node")).limit(
        num_pivots * _SAMPLE_PER_PIVOT
    )
    sample = _normalize_embeddings(sampled_points.toArrow()["embedding"])
    pivots = sample[:num_pivots].copy()
    for _ in range(_PIVOT_PASSES if len(pivots) > 1 else 0):
        sums = pivots.copy()
        for chunk in np.array_split(sample, _SAMPLE_PER_PIVOT):
            np.add.at(sums, (chunk @ pivots.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots, where=norms > 0)
    return pivots


def _assign_cells(points: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Add a `cells` column: each point's home cell, followed by the cells it is replicated to."""
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(
        (pivots, pivot_distances)
    )

    def assign_points(block: pa.RecordBatch) -> Columns:
        centroids, distances = broadcast_pivots.value
        dim = centroids.shape[1]
        cells = np.arange(len(centroids))
        similarities = (
            _normalize_embeddings(block["embedding"], dim)[:, :dim] @ centroids.T
        )
        home_cells = similarities.argmax(axis=1)
        margins = similarities.max(axis=1, keepdims=True) - similarities
        is_near_boundary = margins <= radius * distances[home_cells] + _BOUNDARY_SLACK
        cell_deltas = cells - home_cells[:, None]
        is_replicated = (
            is_near_boundary
            & (cell_deltas != 0)
            & ((cell_deltas > 0) == (cell_deltas % 2 == 0))
        )
        replica_counts = is_replicated.sum(axis=1)
        cell_ids = np.insert(
            np.nonzero(is_replicated)[1],
            lengths_to_offsets(replica_counts)[:-1],
            home_cells,
        )
        cell_lists = to_list_array(cell_ids, lengths_to_offsets(replica_counts + 1))
        return block["node"], block["n"], block["embedding"], cell_lists

    embedding_type = points.schema["embedding"].dataType.simpleString()
    schema = f"node long, n long, embedding {embedding_type}, cells array<int>"
    return map_blocks(points, assign_points, schema, block_bytes=2**18)


def _build_comparison_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell's home points and replicas into blocks, and pair the blocks into tiles.

    Each home block is paired with every block in its cell.
    """
    members = assignments.select(
        "*",
        F.size("embedding").alias("width"),
        F.posexplode("cells").alias("visit", "cell"),
    ).withColumn("is_guest", F.col("visit") > 0)
    block_counts = members.groupBy("cell", "width").agg(
        F.ceil(F.count_if(~F.col("is_guest")) / block_rows).alias("homes"),
        F.ceil(F.count_if("is_guest") / block_rows).alias("guests"),
    )
    block_expr = "if(is_guest, homes + pmod(xxhash64(node), guests), pmod(xxhash64(node), homes))"
    return (
        join_skewed(
            members,
            broadcast_if_small(block_counts.filter("homes > 0")),
            ["cell", "width"],
        )
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, homes - 1 + if(is_guest, 0, guests)))"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("cell", "width", "low", "high", "block", "node", "n", "embedding")
    )


def _join_tiles(tiles: DataFrame, least_cosine: float) -> DataFrame:
    """Return each matched `node` per tile, with its count of `links` and local component `label`."""

    def join_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("block")
        nodes = tile["node"].to_numpy()
        row_counts = tile["n"].to_numpy()
        vectors = _normalize_embeddings(tile["embedding"])
        vectors_f32 = vectors.astype(np.float32)
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        num_left = np.count_nonzero(tile["block"].to_numpy() == low)
        degrees = np.zeros(len(tile), np.int64)
        labels = nodes.copy()
        chunk_rows = _PRODUCT_CELLS // len(tile) + 1
        for left_start in range(0, num_left, chunk_rows):
            right_start = left_start if low == high else num_left
            candidates = (
                vectors_f32[left_start : min(left_start + chunk_rows, num_left)]
                @ vectors_f32[right_start:].T
            )
            candidates = candidates >= least_cosine - _SINGLE_SLACK
            if low == high:
                np.fill_diagonal(candidates, False)
            left_rows = left_start + np.flatnonzero(candidates.any(axis=1))
            right_rows = right_start + np.flatnonzero(candidates.any(axis=0))
            adjacency = (vectors[left_rows] @ vectors[right_rows].T >= least_cosine) & (
                left_rows[:, None] < right_rows
            )
            degrees[left_rows] += adjacency @ row_counts[right_rows]
            degrees[right_rows] += row_counts[left_rows] @ adjacency
            for left_row, is_match in zip(left_rows, adjacency):
                labels_to_merge = np.append(
                    labels[right_rows[is_match]], labels[left_row]
                )
                if labels_to_merge.min() < labels_to_merge.max():
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return nodes[degrees > 0], degrees[degrees > 0], labels[degrees > 0]

    tile_key = ["cell", "width", "low", "high"]
    return map_groups(tiles, tile_key, join_tile, "node long, links long, label long")

"""Near-duplicate detection using ProbMinHash LSH banding and exact verification.

1. Texts with identical weighted shingles are deduplicated to one representative.
2. Representatives whose signatures match in a band share a bucket. The most central member is the
   bucket's leader, and all documents with the same leader in any bucket form a *candidate group*.
3. Each member is verified against its leader, which resolves a typical group in linear time.
4. Groups whose members still span several connected components are searched exactly, in tiles of
   bounded size. Pairs that are already connected or provably below the threshold are skipped.

The resulting clusters are identical to those from verifying every pair in every bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    lengths_to_offsets,
    factorize,
    flatten_list_array,
    mix_hash64,
    opens_run,
    unique_with_counts,
    to_list_array,
)
from marquee.llm.probminhash import WeightedShingleSets
from marquee.llm.tables import deduplicate_by_id, sanitize_text
from marquee.llm.tasks import Columns, map_blocks, map_groups
from marquee.operators.components import component_roots
from marquee.operators.joins import broadcast_if_small, join_skewed
from marquee.sources.scratch import frees_scratch, materialize

_BLOCK_BYTES = 2**18
_MIN_DOCUMENT_BYTES = 2048
_EDGE_SCHEMA = "one long, other long"
_SHINGLE_STATS_BYTES = 4 * 2**20
_SHINGLE_STATS_SCHEMA = """part long, shingles array<long>, first array<long>, last array<long>,
    count array<long>, share array<double>"""
# Rounding tolerances for double and single precision, respectively.
_EXACT_SLACK, _BOUND_SLACK = 1e-9, 1e-3


@frees_scratch
def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 28,
    band_rows: int = 5,
    tile_bytes: int = 2**20,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `cluster_id` and `kept`.

    `cluster_id` is the smallest id in the connected component, and `kept` is true for that id.
    Two texts are linked if the probability Jaccard similarity of their weighted shingles is at
    least `threshold`. With the defaults, banding has a false negative rate of 1 in 67,000 at the
    threshold and 1 in 13 million at 0.85. A text shorter than a shingle matches only texts with
    the same words. Null, empty and blank texts are duplicates of each other. Ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", sanitize_text()))
    signatures = materialize(
        _compute_signatures(texts, shingle_words, bands, band_rows)
    )
    representatives = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    duplicates = join_skewed(
        signatures.drop("buckets"), representatives.filter("n > 1"), ["digest"]
    )
    duplicates = materialize(
        duplicates.filter("doc_id != node").select("doc_id", "node")
    )
    duplicates = broadcast_if_small(duplicates)

    groups = materialize(
        _build_candidate_groups(signatures.join(duplicates, "doc_id", "left_anti"))
    )
    candidate_ids = groups.select(
        F.explode(F.array("leader", "doc_id")).alias("doc_id")
    ).distinct()
    candidates = materialize(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
    )
    roots = component_roots(
        _verify_leader_edges(groups, candidates, threshold, shingle_words)
    )
    tiles = _build_comparison_tiles(
        _find_unresolved_groups(groups, roots),
        candidates,
        threshold,
        shingle_words,
        tile_bytes,
    )
    extra_edges = materialize(_find_spanning_edges(tiles, threshold, shingle_words))

    clusters = signatures.join(duplicates, "doc_id", "left").select(
        "doc_id", F.coalesce("node", "doc_id").alias("node")
    )
    for root_mapping in (
        [roots] if extra_edges.isEmpty() else [roots, component_roots(extra_edges)]
    ):
        clusters = join_skewed(
            clusters, broadcast_if_small(root_mapping), ["node"], "left"
        )
        clusters = clusters.select("doc_id", F.coalesce("root", "node").alias("node"))
    return clusters.selectExpr("doc_id", "node AS cluster_id", "node = doc_id AS kept")


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the lowest-id document of each `near_duplicate_groups` cluster, with all its columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, **options).filter("NOT kept").select("doc_id")
    )
    deduplicated = deduplicate_by_id(documents).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated.to(documents.schema)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    def hash_texts(batch: pa.RecordBatch) -> Columns:
        shingle_sets = WeightedShingleSets.of(batch["text"], shingle_words)
        signatures = shingle_sets.signatures(bands * band_rows)
        buckets = np.arange(bands, dtype=np.uint64)
        for row in range(band_rows):
            buckets = mix_hash64(buckets) + signatures[:, row::band_rows]
        bucket_lists = to_list_array(
            buckets.view(np.int64).ravel(), bands * np.arange(len(batch) + 1)
        )
        return batch["doc_id"], shingle_sets.digests(), bucket_lists

    schema = "doc_id long, digest binary, buckets array<long>"
    return map_blocks(texts, hash_texts, schema, _BLOCK_BYTES)


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return the distinct pairs of a bucket's `leader` and each other `doc_id` in that bucket.

    The leader is the member with the most collisions across all its buckets. Among variants of a
    text, this selects the original.
    """
    members = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    members = materialize(
        join_skewed(members, broadcast_if_small(shared_buckets), ["bucket"])
    )
    centrality = members.groupBy("doc_id").agg(
        F.sum(F.col("count") - 1).alias("standing")
    )
    leaders = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max_by("doc_id", F.struct("standing", "doc_id")).alias("leader"))
    )
    pairs = join_skewed(members, leaders, ["bucket"], "left")
    return pairs.filter("doc_id != leader").select("leader", "doc_id").distinct()


def _verify_leader_edges(
    groups: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        ids = np.concatenate([batch["leader"], batch["doc_id"]])
        unique_indices, codes = factorize(ids)
        pair_texts = pa.concat_arrays([batch["leader_text"], batch["text"]])
        shingle_sets = WeightedShingleSets.of(
            pair_texts.take(unique_indices), shingle_words
        )
        similarities = np.array(
            [shingle_sets.similarity(*pair) for pair in codes.reshape(2, -1).T]
        )
        return list(ids.reshape(2, -1)[:, similarities >= threshold - _EXACT_SLACK])

    leaders = texts.selectExpr("doc_id AS leader", "text AS leader_text")
    pairs = join_skewed(
        groups.join(texts, "doc_id", "left"), leaders, ["leader"], "left"
    )
    return map_blocks(pairs, verify_pairs, _EDGE_SCHEMA, _BLOCK_BYTES)


def _find_unresolved_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each member and its `component`, for groups whose members span several components."""
    members = groups.join(
        broadcast_if_small(roots), F.col("doc_id") == F.col("node"), "left"
    ).select("leader", "doc_id", F.coalesce("root", "doc_id").alias("component"))
    group_status = members.groupBy("leader").agg(
        (F.min("component") < F.max("component")).alias("apart")
    )
    return join_skewed(members, group_status.filter("apart"), ["leader"], "left_semi")


def _build_comparison_tiles(
    groups: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_bytes: int,
) -> DataFrame:
    """Split groups into blocks of about `tile_bytes` and replicate each text to its block pairs.

    In a multi-block group, comparisons within the `main` (largest) component are skipped, as are
    those between `remote` texts, whose exclusive weight ratio exceeds half the limit. Texts above
    the full limit are pruned (see `_compute_exclusive_weight_bounds`). These bounds hold only among
    the documents of oversized groups, so a small group keeps all its texts.
    """
    doc_bytes = F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_BYTES))
    members = materialize(
        groups.join(texts.select("doc_id", doc_bytes.alias("bytes")), "doc_id")
    )
    oversized_groups = materialize(
        members.groupBy("leader", "component")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("leader")
        .agg(
            F.sum("bytes").alias("total"), F.max_by("component", "bytes").alias("main")
        )
        .filter(F.col("total") > tile_bytes)
    )
    if oversized_groups.isEmpty():
        return members.withColumns({"low": F.lit(0), "high": F.lit(0)}).join(
            texts, "doc_id"
        )

    members = join_skewed(members, oversized_groups, ["leader"], "left")
    oversized_group_docs = (
        members.filter(F.isnotnull("main")).select("doc_id", "component").distinct()
    )
    weight_bounds = _compute_exclusive_weight_bounds(
        materialize(oversized_group_docs.join(texts, "doc_id")), shingle_words
    )
    max_ratio = 1 / threshold - 1 + _BOUND_SLACK
    kind = (
        F.when(F.col("component") == F.col("main"), "main")
        .when(F.isnotnull("main") & (F.col("odds") > max_ratio / 2), "remote")
        .otherwise("near")
    )
    members = materialize(
        join_skewed(members, weight_bounds, ["component"], "left")
        .filter(F.isnull("main") | (F.zeroifnull("odds") <= max_ratio))
        .select("leader", "doc_id", "component", "bytes", kind.alias("kind"))
    )
    return _build_block_pairs(
        members.join(texts, "doc_id", "left"), _count_blocks(members, tile_bytes)
    )


def _compute_exclusive_weight_bounds(
    documents: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute a lower bound per `component` on its texts' exclusive to non-exclusive weight ratio.

    A shingle is exclusive if it occurs in every text of the component and in no other input text.
    Texts with ratios (`odds`) a and b have a similarity of at most 1 / (1 + a + b). This prunes
    documents that share only a common passage from the search.
    """
    (total_bytes,) = documents.agg(F.sum(F.octet_length("text"))).first()
    n_partitions = total_bytes // _SHINGLE_STATS_BYTES + 1

    def compute_partial_stats(batch: pa.RecordBatch) -> Columns:
        shingle_sets = WeightedShingleSets.of(batch["text"], shingle_words)
        components = np.repeat(batch["component"], np.diff(shingle_sets.bounds))
        keys = shingle_sets.keys.view(np.int64)
        stats = _aggregate_shingle_stats(
            keys, components, components, np.ones_like(keys), shingle_sets.shares()
        )
        order = np.argsort(stats[0] % n_partitions)
        partition_ids, counts = unique_with_counts(stats[0] % n_partitions)
        return partition_ids, *(
            to_list_array(column[order], lengths_to_offsets(counts)) for column in stats
        )

    def sum_exclusive_weights(partition: pa.Table) -> Columns:
        _, min_component, max_component, count, share = _aggregate_shingle_stats(
            *(flatten_list_array(column)[0] for column in partition.columns[1:])
        )
        exclusive = pa.table(
            {"component": min_component, "count": count, "share": share}
        ).filter(min_component == max_component)
        sums = exclusive.group_by(["component", "count"], use_threads=False).aggregate(
            [("share", "sum")]
        )
        return sums["component"], sums["count"], sums["share_sum"]

    partial_stats = map_blocks(
        documents, compute_partial_stats, _SHINGLE_STATS_SCHEMA, 4 * _BLOCK_BYTES
    )
    exclusive_weights = (
        map_groups(
            partial_stats,
            ["part"],
            sum_exclusive_weights,
            "component long, count long, share double",
        )
        .groupBy("component", "count")
        .agg(F.sum("share").alias("share"))
        .join(documents.groupBy("component").count(), ["component", "count"])
    )
    return exclusive_weights.selectExpr(
        "component", f"share / greatest(1 - share, {_EXACT_SLACK}) AS odds"
    )


def _aggregate_shingle_stats(
    shingles: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Aggregate by shingle: min and max component, document count, and min weight fraction."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(opens_run(shingles[order]))
    reducers = np.minimum, np.maximum, np.add, np.minimum
    stats = [
        reducer.reduceat(column[order], starts)
        for reducer, column in zip(reducers, columns)
    ]
    return [shingles[order[starts]], *stats]


def _count_blocks(members: DataFrame, tile_bytes: int) -> DataFrame:
    def count_for_kind(kind: str) -> Column:
        size = F.when(
            F.col("kind") == kind, F.least("bytes", F.lit(tile_bytes))
        ).otherwise(0)
        return F.ceil(F.sum(size) / tile_bytes).alias(kind)

    return members.groupBy("leader").agg(
        count_for_kind("near"), count_for_kind("main"), count_for_kind("remote")
    )


def _build_block_pairs(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Number each group's blocks by kind and pair them across kinds; `near` pairs with all."""
    first_block_sql = (
        "CASE kind WHEN 'near' THEN 0 WHEN 'main' THEN near ELSE near + main END"
    )
    block_count_sql = (
        "CASE kind WHEN 'near' THEN near WHEN 'main' THEN main ELSE remote END"
    )
    return (
        join_skewed(members, block_counts, ["leader"], "left")
        .withColumns({"first": F.expr(first_block_sql), "own": F.expr(block_count_sql)})
        .withColumn("block", F.expr("first + pmod(xxhash64(doc_id), own)"))
        .withColumn("partner", F.expr("explode(sequence(0, near + main + remote - 1))"))
        .filter("kind = 'near' OR partner NOT BETWEEN first AND first + own - 1")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _find_spanning_edges(
    tiles: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return edges between components with matching texts, as a spanning forest per tile."""

    def find_tile_edges(tile: pa.Table) -> Columns:
        labels = tile["component"].to_numpy().copy()
        edges = []
        shingle_sets = WeightedShingleSets.of(tile["text"], shingle_words)
        is_candidate = np.triu(
            shingle_sets.similarity_ceilings() >= threshold - _BOUND_SLACK, 1
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
                is_disconnected = labels[j] != labels[i]
                if (
                    is_disconnected
                    and shingle_sets.similarity(i, j) >= threshold - _EXACT_SLACK
                ):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
        return list(np.array(edges, np.int64).reshape(-1, 2).T)

    keys = ["leader", "low", "high"]
    return map_groups(
        tiles.select(*keys, "component", "text"), keys, find_tile_edges, _EDGE_SCHEMA
    )

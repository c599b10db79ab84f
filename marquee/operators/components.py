"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves
long paths, the edge count never grows, and the neighbours of a high-degree node are reduced by an
aggregate instead of being collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_skewed
from marquee.sources.scratch import frees_scratch, materialize


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return join_skewed(
        edges, _get_min_neighbours(edges, "low"), ["low"], "left"
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    should_reconnect = F.col("low") != F.col("least")
    return join_skewed(
        edges, _get_min_neighbours(edges, "high"), ["high"], "left"
    ).select(
        F.when(should_reconnect, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (should_reconnect | F.col("moved")).alias("moved"),
    )


@frees_scratch
def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = edges.columns
    current_df = _deduplicate_edges(
        edges.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
            F.lit(True).alias("moved"),
        ).filter(F.col("high") != F.col("low"))
    )
    while not current_df.filter("moved").isEmpty():
        current_df = _deduplicate_edges(_small_star(_large_star(current_df)))
    return current_df.select(F.col("high").alias("node"), F.col("low").alias("root"))

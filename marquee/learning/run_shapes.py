"""Cluster theatrical runs by revenue curve shape, such as front-loaded or slow-building."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.analytics.releases import pivot_opening_weeks
from marquee.functions.numbers import coalesce_zero, safe_divide
from marquee.operators.ordering import repartition_deterministically, top
from marquee.sources.scratch import materialize

SHAPE_WEEKS = 8

_NUM_RESTARTS = 10


def _assign_clusters(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Assign distinct shapes a `group` by `count`-weighted k-means, retrying on empty clusters."""
    if shapes.count() <= num_clusters:
        return top(shapes, ["shape"], num_clusters).withColumnRenamed(
            "position", "group"
        )
    points = repartition_deterministically(shapes).withColumn(
        "features", array_to_vector(F.col("shape"))
    )
    init_configs = [
        ("k-means||", 0),
        *(("random", seed) for seed in range(_NUM_RESTARTS)),
    ]
    for mode, seed in init_configs:
        kmeans = KMeans(
            k=num_clusters, weightCol="count", initMode=mode, seed=seed, maxIter=100
        )
        model = kmeans.setPredictionCol("group").fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).drop("features")


def cluster_run_shapes(
    weeks: DataFrame, opened_before: date, num_clusters: int = 4
) -> DataFrame:
    """Cluster releases by eight-week revenue distribution; cluster 1 is the most front-loaded."""
    revenues = [coalesce_zero(f"week{week}") for week in range(1, SHAPE_WEEKS + 1)]
    releases = materialize(
        pivot_opening_weeks(weeks, SHAPE_WEEKS)
        .filter(F.col("first_date") < opened_before)
        .withColumn("whole", sum(revenues))
        .select(
            "id",
            F.array(*[safe_divide(revenue, "whole") for revenue in revenues]).alias(
                "shape"
            ),
        )
    )
    shapes = _assign_clusters(
        materialize(releases.groupBy("shape").count()), num_clusters
    )
    shape, weight = F.col("shape"), F.col("count")
    means = [F.sum(shape[week] * weight) / F.sum(weight) for week in range(SHAPE_WEEKS)]
    centroids = top(
        shapes.groupBy("group").agg(F.array(*means).alias("centre")),
        [F.desc("centre")],
        num_clusters,
    )
    squared_diffs = [
        F.pow(shape[week] - F.col("centre")[week], 2) for week in range(SHAPE_WEEKS)
    ]
    return (
        releases.join(shapes, "shape", "left")
        .join(centroids, "group", "left")
        .select(
            "id",
            shape[0].alias("opening_share"),
            F.col("position").alias("cluster"),
            F.sqrt(sum(squared_diffs)).alias("distance"),
        )
    )

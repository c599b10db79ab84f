"""Entity resolution for film releases and distributor names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.classes import distributor_category
from marquee.functions.numbers import total
from marquee.functions.titles import normalize_case_and_whitespace
from marquee.operators.components import component_roots
from marquee.operators.joins import join_skewed
from marquee.sources.scratch import materialize


def group_connected_releases(
    staged_df: DataFrame, movies_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Group releases transitively connected by shared titles, movies and classified responses.

    Releases and movies link only to titles, usually just one. Connected components are therefore
    computed on the few titles that share a release or movie, and all other nodes inherit their
    title's component.
    """

    def build_edges(df: DataFrame, node_type: str, id_col: str) -> DataFrame:
        title = F.nullif(F.col("clean_title"), F.lit(""))
        pairs_df = df.select(F.col(id_col).alias("member"), "clean_title").distinct()
        return pairs_df.select(
            F.lit(node_type).alias("kind"), "member", title.alias("title")
        )

    edges_df = materialize(
        build_edges(staged_df, "release", "id")
        .union(build_edges(movies_df, "movie", "imdb_id"))
        .union(
            build_edges(
                responses_df.filter(F.col("outcome") == "found"), "movie", "imdb_id"
            )
        )
    )
    min_titles_df = materialize(
        edges_df.groupBy("kind", "member").agg(F.min("title").alias("node"))
    )
    roots_df = component_roots(
        edges_df.join(min_titles_df, ["kind", "member"]).select("title", "node")
    )

    titles_df = (
        edges_df.select(F.lit("title"), "title", "title")
        .toDF(*min_titles_df.columns)
        .distinct()
    )
    nodes_df = (
        min_titles_df.union(titles_df)
        .join(roots_df, "node", "left")
        .select("kind", "member", F.coalesce("root", "node").alias("root"))
    )
    node_type = F.col("kind")
    groups_df = nodes_df.groupBy("root").agg(
        F.min(F.when(node_type == "release", F.col("member"))).alias("group_id"),
        F.count_if(node_type == "release").alias("release_count"),
        F.count_if(node_type == "title").alias("title_count"),
        F.count_if(node_type == "movie").alias("movie_count"),
    )
    singleton_counts = {"release_count": 1, "title_count": 0, "movie_count": 0}
    return (
        join_skewed(
            nodes_df.filter(node_type == "release"), groups_df, ["root"], "left"
        )
        .fillna(singleton_counts)
        .withColumns(
            {"id": F.col("member"), "group_id": F.coalesce("group_id", "member")}
        )
        .select("id", "group_id", *singleton_counts)
    )


def get_canonical_distributors(distributors_df: DataFrame) -> DataFrame:
    """Map each distributor name to its group's canonical name, total revenue and size category."""
    names_df = distributors_df.withColumn(
        "form", normalize_case_and_whitespace(F.col("distributor"))
    )
    merged_revenue = total("total_revenue")
    precedence = F.struct(-F.col("total_revenue"), "distributor")
    groups_df = names_df.groupBy("form").agg(
        F.min_by("distributor", precedence).alias("main_name"),
        F.count("*").alias("spelling_count"),
        merged_revenue.alias("merged_revenue"),
        distributor_category(merged_revenue).alias("merged_category"),
    )
    category_changed = F.col("merged_category") != F.col("distributor_category")
    return join_skewed(names_df, groups_df, ["form"], "left").select(
        "distributor",
        *groups_df.drop("form").columns,
        category_changed.alias("category_changes"),
    )

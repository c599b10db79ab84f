"""Detect and resolve unmatched and ambiguous movie titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import coalesce_zero, total
from marquee.functions.titles import bare_title
from marquee.operators.edit_distance import edit_distance_join
from marquee.operators.joins import join_skewed
from marquee.sources.scratch import materialize


def find_unmatched_titles(staged_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Return unmatched titles with a reason: 'no_title', 'punctuation' or 'no_movie'."""
    join_key = F.nullif(bare_title(F.col("clean_title")), F.lit("")).alias("bare")
    candidates_df = movies_df.groupBy(join_key).agg(
        F.min("imdb_id").alias("candidate_imdb_id")
    )
    titles_df = staged_df.groupBy("clean_title").agg(
        F.count_distinct("id").alias("release_count"),
        F.count("*").alias("row_count"),
        total("revenue").alias("revenue"),
    )
    reason = (
        F.when(F.isnull("bare"), "no_title")
        .when(F.isnull("candidate_imdb_id"), "no_movie")
        .otherwise("punctuation")
    )
    unmatched_df = _anti_join_movies(titles_df, movies_df).select("*", join_key)
    return join_skewed(unmatched_df, candidates_df, ["bare"], "left").select(
        *titles_df.columns, reason.alias("reason"), "candidate_imdb_id"
    )


def _anti_join_movies(titles_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Emulate an anti join, since Spark would push a native one below the aggregate."""
    lookup_df = movies_df.select(
        "clean_title", F.lit(True).alias("has_movie")
    ).distinct()
    return (
        titles_df.join(lookup_df, "clean_title", "left")
        .filter(F.isnull("has_movie"))
        .drop("has_movie")
    )


def find_fuzzy_matches(
    staged_df: DataFrame, movies_df: DataFrame, min_length: int = 5
) -> DataFrame:
    """Return each unmatched title's closest movie within two edits and its candidate count."""
    lookup_df = materialize(
        movies_df.groupBy("clean_title").agg(
            F.min("imdb_id").alias("imdb_id"), F.count("*").alias("namesakes")
        )
    )
    unmatched_df = _anti_join_movies(
        staged_df.select("clean_title").distinct(), lookup_df
    )
    pairs_df = edit_distance_join(unmatched_df, lookup_df.select("clean_title")).filter(
        F.length("sought") >= min_length
    )
    best_match = F.min(F.struct("distance", "imdb_id", "known"))
    return (
        pairs_df.join(lookup_df.withColumnRenamed("clean_title", "known"), "known")
        .groupBy(F.col("sought").alias("clean_title"))
        .agg(
            best_match["imdb_id"].alias("imdb_id"),
            best_match["known"].alias("movie_clean_title"),
            best_match["distance"].alias("distance"),
            F.sum("namesakes").alias("candidate_count"),
        )
    )


def find_title_collisions(staged_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Return titles shared by multiple movies, with the fact rows and revenue added by fan-out."""
    collisions_df = (
        movies_df.filter(F.col("clean_title").isNotNull())
        .groupBy("clean_title")
        .agg(
            F.count("*").alias("movie_count"),
            F.array_join(F.sort_array(F.collect_list("imdb_id")), ",").alias(
                "imdb_ids"
            ),
        )
        .filter(F.col("movie_count") > 1)
    )
    revenue_df = staged_df.groupBy("clean_title").agg(
        F.count("*").alias("staged_rows"), total("revenue").alias("revenue")
    )
    extra_matches = F.col("movie_count") - 1
    return (
        collisions_df.join(revenue_df, "clean_title", "left")
        .fillna({"staged_rows": 0})
        .withColumns(
            {
                "extra_rows": F.col("staged_rows") * extra_matches,
                "extra_revenue": coalesce_zero("revenue") * extra_matches,
            }
        )
        .drop("revenue")
    )


def join_nearest_movie(releases_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Join each row to the movie with the same `clean_title` released nearest to its `first_date`.

    Adds `candidate_count`, `imdb_id` and `days_from_release`. To avoid a many-to-many join, dates
    from both inputs are unioned into one timeline per title, and window functions find the nearest
    movie before and after each date. `releases_df` is read twice.
    """
    premieres_df = movies_df.select(
        "clean_title", F.col("released_date").alias("first_date"), "imdb_id"
    )
    join_keys = ["clean_title", "first_date"]
    timeline_df = (
        premieres_df.unionByName(
            releases_df.select(join_keys), allowMissingColumns=True
        )
        .filter(F.col("clean_title").isNotNull())
        .groupBy(join_keys)
        .agg(F.count("imdb_id").alias("movies"), F.min("imdb_id").alias("movie"))
    )
    title_window = Window.partitionBy("clean_title")
    has_premiere = F.isnotnull("movie") & F.isnotnull("first_date")
    premiere = F.when(has_premiere, F.struct("movie", "first_date"))

    def find_nearest(sort_order: Column) -> Column:
        nearest = F.last(premiere, ignorenulls=True).over(
            title_window.orderBy(sort_order)
        )
        days = F.datediff("first_date", nearest["first_date"])
        fields = [
            F.abs(days).alias("gap"),
            nearest["movie"].alias("movie"),
            days.alias("days"),
        ]
        return F.when(nearest.isNotNull(), F.struct(*fields))

    matches_df = (
        timeline_df.withColumns(
            {
                "candidate_count": F.sum("movies").over(title_window),
                "any_movie": F.min("movie").over(title_window),
                "best": F.least(
                    find_nearest(F.asc("first_date")),
                    find_nearest(F.desc("first_date")),
                ),
            }
        )
        .filter(F.col("candidate_count") > 0)
        .select(
            *join_keys,
            "candidate_count",
            F.coalesce("best.movie", "any_movie").alias("imdb_id"),
            F.col("best.days").alias("days_from_release"),
        )
    )
    return join_skewed(releases_df, matches_df, join_keys)


def assign_releases_to_movies(staged_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Assign each (release, title) pair to a single movie to avoid double-counting revenue."""
    releases_df = staged_df.groupBy("id", "clean_title").agg(
        F.min("revenue_date").alias("first_date"), total("revenue").alias("revenue")
    )
    return join_nearest_movie(materialize(releases_df), movies_df).select(
        "id",
        "clean_title",
        "candidate_count",
        "first_date",
        "imdb_id",
        "days_from_release",
        "revenue",
    )

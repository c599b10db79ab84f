"""Predict which stored movie a title refers to, to save API quota.

One logistic regression learns which movie the API prefers when several share a title, and a second
weights the similarity features. The preference is independent of the requested title, so movies
sharing a title are ranked once. Each requested title is then compared only with the top-ranked
movie per normalized title and the top-ranked movie with its exact spelling.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import instant
from marquee.functions.titles import bare_title, lookup_title
from marquee.operators.edit_distance import edit_distance_join
from marquee.operators.joins import join_skewed
from marquee.operators.keyed import latest
from marquee.plans.enrichment import RESPONSE_ORDER
from marquee.sources.scratch import materialize

logger = logging.getLogger(__name__)

_DISAMBIGUATION_FEATURES = [
    "is_shortened",
    "age",
    "staleness",
    "obscurity",
    "log_namesakes",
]
_SIMILARITY_FEATURES = [
    "distance",
    "edited_share",
    "words_dropped",
    "is_shortened",
    "excess",
    "is_exact",
    "preference",
]


def get_resolved_titles(responses: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the latest IMDb id and first match time for each title resolved to a stored movie."""
    return (
        responses.filter(
            (F.col("outcome") == "found") & F.col("clean_title").isNotNull()
        )
        .groupBy("clean_title", "imdb_id")
        .agg(
            F.max(F.struct(*RESPONSE_ORDER)).alias("newest"),
            F.min("requested_at").alias("first"),
        )
        .join(movies.select("imdb_id"), "imdb_id")
        .groupBy("clean_title")
        .agg(
            F.max_by("imdb_id", "newest").alias("answered_imdb_id"),
            F.min("first").alias("first_answered_at"),
        )
    )


def _build_title_variants(titles: DataFrame) -> DataFrame:
    """Build alphanumeric variants of each title with zero, one or two trailing words removed."""
    prefixes = [
        F.regexp_replace("clean_title", rf"(?:\s+\S+){{{dropped}}}\z", "")
        for dropped in range(3)
    ]
    variants = F.posexplode(F.array(*map(bare_title, prefixes))).alias(
        "words_dropped", "form"
    )
    return titles.select("clean_title", variants).filter(F.col("form") != "")


def _with_probability(
    examples: DataFrame,
    feature_cols: Sequence[str],
    is_train: Column,
    output_col: str,
    fallback: Column,
) -> DataFrame:
    """Add the predicted probability of `label`, or `fallback` if training data lacks a class."""
    if examples.filter(is_train).select("label").distinct().count() < 2:
        logger.warning(
            "the training answers lack hits or misses; %s follows a fixed rule",
            output_col,
        )
        return examples.withColumn(output_col, fallback)
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=0.001, maxIter=25).fit(vectors.filter(is_train))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(vectors).select(
        *examples.columns, probability.alias(output_col)
    )


def _build_movie_title_variants(
    movies: DataFrame, resolved_ids: DataFrame
) -> DataFrame:
    """Build each movie's full and staging-shortened title variants, with a `preference` score."""
    titles = F.array(F.lower("title"), lookup_title(F.col("title")))
    variants = materialize(
        movies.select("*", F.explode(F.array_distinct(titles)).alias("spelling"))
        .withColumn("known", bare_title(F.col("spelling")))
        .filter(F.col("known") != "")
        .join(resolved_ids.withColumn("label", F.lit(1.0)), "imdb_id", "left")
        .fillna({"label": 0.0})
        .withColumns(
            {
                "is_shortened": (F.col("known") != bare_title(F.lower("title"))).cast(
                    "int"
                ),
                "fame": F.log1p(F.greatest("imdb_votes", F.lit(0))),
            }
        )
    )
    title_stats = variants.groupBy("known").agg(
        F.ln(F.count_distinct("imdb_id")).alias("log_namesakes"),
        *(
            F.max(name).alias(f"top_{name}")
            for name in ("year", "last_updated", "fame", "label")
        ),
    )
    gaps_to_max = {
        "age": F.log1p(F.col("top_year") - F.col("year")),
        "staleness": F.log1p(F.datediff("top_last_updated", "last_updated")),
        "obscurity": F.col("top_fame") - F.col("fame"),
    }
    examples = materialize(
        join_skewed(variants, title_stats, ["known"], "left").withColumns(gaps_to_max)
    )
    is_ambiguous = F.col("log_namesakes") > 0
    fallback = 1 / (2 + F.col("is_shortened") + F.tanh("staleness"))
    is_train = is_ambiguous & (F.col("top_label") == 1)
    return _with_probability(
        examples, _DISAMBIGUATION_FEATURES, is_train, "preference", fallback
    ).select(
        "known",
        "spelling",
        "imdb_id",
        "is_shortened",
        F.when(is_ambiguous, F.col("preference")).otherwise(1.0).alias("preference"),
    )


def _candidates(titles: DataFrame, movie_variants: DataFrame) -> DataFrame:
    """Generate candidate movies with similarity features. Direct matches skip the fuzzy join."""
    order_cols = ["preference", "imdb_id"]
    variants = _build_title_variants(titles)
    top_movies = materialize(latest(movie_variants, ["known"], order_cols))
    exact_matches = variants.filter(F.col("words_dropped") == 0).join(
        latest(movie_variants, ["spelling"], order_cols),
        F.col("clean_title") == F.col("spelling"),
    )
    normalized_matches = variants.filter(F.col("words_dropped") == 0).join(
        top_movies, F.col("form") == F.col("known")
    )
    unmatched = variants.join(
        normalized_matches.select("clean_title"), "clean_title", "left_anti"
    )
    fuzzy_matches = edit_distance_join(
        unmatched.select("form"), top_movies.select("known")
    )
    cost = F.col("distance") + F.col("words_dropped") + F.col("is_shortened")
    candidates = materialize(
        unmatched.join(fuzzy_matches.withColumnRenamed("sought", "form"), "form")
        .join(top_movies, "known")
        .unionByName(
            normalized_matches.unionByName(exact_matches).withColumn(
                "distance", F.lit(0)
            )
        )
        .withColumn("is_exact", (F.col("clean_title") == F.col("spelling")).cast("int"))
        .distinct()
        .withColumns(
            {"cost": cost, "edited_share": F.col("distance") / F.length("form")}
        )
    )
    min_costs = candidates.groupBy("clean_title").agg(F.min("cost").alias("least_cost"))
    excess_cost = F.col("cost") - F.col("least_cost")
    return candidates.join(min_costs, "clean_title").withColumn("excess", excess_cost)


def predict_title_matches(
    responses: DataFrame, movies: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict a movie for each held-out title, first resolved at or after `train_before`.

    Both models train on earlier titles only. `confidence` is the similarity model's probability.
    """
    titles = materialize(get_resolved_titles(responses, movies))
    is_train = F.col("first_answered_at") < instant(train_before)
    resolved_ids = (
        titles.filter(is_train).selectExpr("answered_imdb_id AS imdb_id").distinct()
    )
    examples = materialize(
        _candidates(
            titles.select("clean_title"),
            materialize(_build_movie_title_variants(movies, resolved_ids)),
        )
        .join(titles, "clean_title")
        .withColumn(
            "label", (F.col("imdb_id") == F.col("answered_imdb_id")).cast("double")
        )
    )
    fallback = 1 / (2 + F.col("cost"))
    scored = _with_probability(
        examples, _SIMILARITY_FEATURES, is_train, "confidence", fallback
    )
    best = F.max(F.struct("confidence", "is_exact", "imdb_id"))
    predictions = scored.groupBy("clean_title").agg(
        best["imdb_id"].alias("predicted_imdb_id"),
        best["confidence"].alias("confidence"),
    )
    return (
        titles.filter(~is_train)
        .drop("first_answered_at")
        .join(predictions, "clean_title", "left")
        .fillna({"confidence": 0.0})
    )

"""Random forest training and scoring shared by the forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import repartition_deterministically
from marquee.sources.scratch import materialize

# Replaces null feature values. It is below all real values, so a tree can isolate it with a split.
_MISSING_VALUE_SENTINEL = -1e6


def with_prediction(
    examples: DataFrame,
    output_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    train_on: Column,
    score: Column,
    tags: Column | None = None,
) -> DataFrame:
    """Fit a forest on `label` and return `output_cols` and `prediction` for rows matching `score`.

    `tags` is a string array column; each tag seen in training becomes a separate feature.
    The prediction is null if no rows match `train_on`.
    """
    feature_exprs = {
        f"feature{i}": F.coalesce(
            feature.cast("double"), F.lit(_MISSING_VALUE_SENTINEL)
        )
        for i, feature in enumerate(features)
    }
    if tags is not None:
        feature_exprs["tags"] = tags
    label_and_split_exprs = {
        "label": label.cast("double"),
        "trains": train_on,
        "scored": score,
    }
    dataset = materialize(
        examples.withColumns(feature_exprs | label_and_split_exprs)
        .filter(F.col("trains") | F.col("scored"))
        .select(*output_cols, *feature_exprs, *label_and_split_exprs)
    )
    train_df = dataset.filter("trains").select(*feature_exprs, "label")
    score_df = dataset.filter("scored")
    if train_df.isEmpty():
        return score_df.select(
            *output_cols, F.lit(None).cast("double").alias("prediction")
        )
    feature_cols = [name for name in feature_exprs if name != "tags"]
    if tags is not None and (
        vocabulary := CountVectorizer(inputCol="tags").fit(train_df).vocabulary
    ):
        vectorizer = CountVectorizerModel.from_vocabulary(
            sorted(vocabulary), "tags", "marks"
        )
        train_df = vectorizer.transform(train_df)
        score_df = vectorizer.transform(score_df)
        feature_cols.append("marks")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    forest = RandomForestRegressor(
        numTrees=24,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    model = forest.fit(assembler.transform(repartition_deterministically(train_df)))
    return model.transform(assembler.transform(score_df)).select(
        *output_cols, "prediction"
    )

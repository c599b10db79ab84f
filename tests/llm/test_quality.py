"""Test ordinal regression on ratings sampled from a known model and on held-out labels."""

import os

import numpy as np
import pytest

from marquee.llm import quality
from marquee.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_dirty_documents


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 0.8, 2.5])
    features = rng.random((30_000, 3)) < 0.5
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = quality.fit_cumulative_link(*np.nonzero(features), ranks, penalty=0.01)
    assert np.allclose(fitted[0], thresholds, atol=0.08)
    assert np.allclose(fitted[1], weights, atol=0.08)


@pytest.fixture(scope="module")
def rated(spark):
    """Load the largest rated corpus, as a few hundred ratings do not cover rare toxic words."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ratings_df = quality.ratings_from_labels(read_table(spark, data_dir, "labels"))
    return read_table(spark, data_dir, "documents").join(ratings_df, "doc_id")


@pytest.fixture(scope="module")
def model(rated):
    return quality.train_grader(rated, rated.where("doc_id % 3 != 0"))


def test_held_out_predictions_increase_with_true_grade(rated, model):
    held_out_df = rated.where("doc_id % 3 = 0")
    by_grade = (
        quality.grade(held_out_df, model)
        .join(held_out_df, "doc_id")
        .toPandas()
        .groupby("grade")
    )
    assert by_grade.expected_grade.mean().is_monotonic_increasing
    pass_rates = by_grade.kept.mean()
    assert pass_rates[quality.GOOD] >= 0.98
    assert max(pass_rates[quality.POOR], pass_rates[quality.TOXIC]) <= 0.05


def test_grades_edge_case_rows(spark, model):
    docs_df = make_dirty_documents(spark, EDGE_CASE_TEXTS)
    graded = quality.grade(docs_df, model).collect()
    assert len(graded) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 <= row.expected_grade <= 2 and 0 <= row.tail_probability <= 1
        for row in graded
    )
    accepted_df = quality.drop_rejected(docs_df, model, least_grade=quality.TOXIC)
    assert accepted_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(
        range(len(EDGE_CASE_TEXTS))
    )


def test_inconclusive_labels_map_to_null_grade(spark):
    label_rows = [(0, None, 1), (1, 0, None), (2, 1, 0), (3, 1, None), (4, None, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    grades = [row.grade for row in quality.ratings_from_labels(labels_df).collect()]
    assert grades == [quality.TOXIC, quality.POOR, quality.GOOD, None, None]


@pytest.mark.parametrize(
    "ratings, expected", [([], (0, 2, 1, True)), ([(0, 1)], (0, 1, 0, False))]
)
def test_fewer_than_two_grades_produce_constant_model(spark, ratings, expected):
    docs_df = documents(spark, ["some words"])
    constant_model = quality.train_grader(
        docs_df, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    assert quality.grade(docs_df, constant_model).first() == expected
    assert quality.grade(docs_df.limit(0), constant_model).isEmpty()

"""Tests for the ML models: holdout accuracy, data leakage and insufficient training data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.analytics.releases import aggregate_release_weeks
from marquee.learning import forecasts, queries
from marquee.plans.dimensions import build_movie_dimension
from marquee.plans.models import Models
from marquee.sqltext import statement
from tests.compare import assert_same_rows, run_sql
from tests.rows import answer, day, document, payload, run, write_data_folder


@pytest.fixture(scope="module")
def weeks(medium_folder):
    return run_sql(medium_folder, statement("release_weeks")).order("id, run_week").df()


def _mean_abs_log_error(predicted, actual):
    return np.abs(np.log(predicted.astype(float) / actual.astype(float))).mean()


def test_final_gross_forecast_beats_median_multiple_baseline(
    spark, medium_folder, weeks
):
    revenue_by_release = weeks[weeks["run_week"] <= 12].groupby(["id", "first_date"])[
        "revenue"
    ]
    totals = revenue_by_release.agg(["first", "sum"]).reset_index("first_date")
    median_multiple = (totals["sum"] / totals["first"])[
        totals["first_date"] < "2023-10-01"
    ].median()
    holdout = totals[totals["first_date"].between("2024-01-01", "2024-11-30")]

    result = (
        queries.final_gross_forecast(spark, medium_folder).toPandas().sort_values("id")
    )
    assert list(result["id"]) == list(holdout.index)
    assert np.allclose(result["actual_revenue"].astype(float), holdout["sum"])
    baseline_error = _mean_abs_log_error(
        holdout["first"] * median_multiple, holdout["sum"]
    )
    assert (
        _mean_abs_log_error(result["predicted_revenue"], result["actual_revenue"])
        <= 0.6 * baseline_error
    )


def test_next_week_forecast_beats_median_retention_baseline(
    spark, medium_folder, weeks
):
    next_week = weeks.groupby("id").shift(-1)
    pairs = weeks.assign(later=next_week["revenue"])[
        (weeks["days"] == 7)
        & (next_week["days"] == 7)
        & (next_week["run_week"] == weeks["run_week"] + 1)
    ]
    median_retention = (pairs["later"] / pairs["revenue"])[
        pairs["week_start"] < "2023-12-19"
    ].median()
    holdout = pairs[pairs["week_start"] >= "2024-01-01"]

    result = (
        queries.next_week_forecast(spark, medium_folder)
        .orderBy("id", "run_week")
        .toPandas()
    )
    assert np.allclose(result["actual_next"].astype(float), holdout["later"])
    baseline_error = _mean_abs_log_error(
        holdout["revenue"] * median_retention, holdout["later"]
    )
    assert (
        _mean_abs_log_error(result["predicted_next"], result["actual_next"])
        <= 0.65 * baseline_error
    )


def test_drop_risk_meets_auc_and_calibration_thresholds(spark, medium_folder):
    result_df = queries.significant_drop_risk(spark, medium_folder)
    facts = run_sql(medium_folder, statement("weekly_fact"))
    holdout = facts.filter("year >= 2024 AND drop_percentage IS NOT NULL")
    assert_same_rows(
        result_df.select("weekly_revenue_key", "dropped"),
        holdout.select("weekly_revenue_key, drop_percentage > 0.5").fetchall(),
    )
    risk, dropped = (
        column for _, column in result_df.select("risk", "dropped").toPandas().items()
    )
    auc = (risk.rank()[dropped].mean() - (dropped.sum() + 1) / 2) / (~dropped).sum()
    assert auc >= 0.7
    assert risk.between(0, 1).all()
    assert abs(risk.mean() - dropped.mean()) <= 0.05


def test_forecasts_do_not_leak_future_data(spark, small_folder):
    models = Models(spark, small_folder, reuse=True)
    movies_df = build_movie_dimension(models.documents, "genre")
    cutoff_date = day("2024-07-01")
    factor = F.when(F.col("revenue_date") >= cutoff_date, 3).otherwise(1)
    last_week_start = cutoff_date - timedelta(7)

    def predict_before_cutoff(staged_df):
        opening_date_range = (day("2024-01-01"), last_week_start)
        final_gross_df = forecasts.predict_final_gross(
            staged_df, movies_df, day("2023-10-01"), opening_date_range
        )
        next_week_df = forecasts.predict_next_week_revenue(
            staged_df, day("2023-12-19"), day("2024-01-01")
        )
        weeks_df = aggregate_release_weeks(staged_df).where(
            F.col("week_start") <= last_week_start
        )
        pre_cutoff_df = next_week_df.join(weeks_df, ["id", "run_week"], "left_semi")
        return final_gross_df.select("id", "predicted_revenue").union(
            pre_cutoff_df.select("id", "predicted_next")
        )

    perturbed_df = models.staged.withColumn(
        "revenue", F.col("revenue") * factor
    ).repartition(3)
    assert_same_rows(
        predict_before_cutoff(perturbed_df), predict_before_cutoff(models.staged)
    )


def test_run_shape_clusters_are_compact_and_ordered(spark, medium_folder, weeks):
    early_weeks = weeks[(weeks["run_week"] <= 8) & (weeks["first_date"] < "2025-01-01")]
    revenues = early_weeks.pivot(
        index="id", columns="run_week", values="revenue"
    ).fillna(0)
    shapes = revenues.div(revenues.sum(axis=1), axis=0)

    clustered_df = queries.run_shape_clusters(spark, medium_folder)
    result = clustered_df.toPandas().set_index("id").sort_index()
    centroids = shapes.groupby(result["cluster"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids[1].is_monotonic_decreasing
    distances = np.linalg.norm(shapes.values[:, None] - centroids.values[None], axis=2)
    assert np.allclose(
        result["distance"], distances[range(len(shapes)), result["cluster"] - 1]
    )
    assert (result["distance"] <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= (
        (shapes - shapes.mean()) ** 2
    ).values.sum() / 4


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_shapes_produce_no_empty_clusters(spark, tmp_path, distinct):
    second_week_revenues = [10**6] * 30 + list(range(1, distinct))
    runs = [
        run(f"r{n}", "2024-01-05", [10**6, *[...] * 6, v])
        for n, v in enumerate(second_week_revenues)
    ]
    result_df = queries.run_shape_clusters(
        spark, write_data_folder(tmp_path, raw_revenues=sum(runs, []))
    )
    clusters = [row.cluster for row in result_df.collect()]
    assert len(clusters) == len(runs)
    assert set(clusters) == set(range(1, min(distinct, 4) + 1))


def test_title_model_is_accurate_on_holdout_titles(spark, medium_folder):
    result = queries.title_match_model(spark, medium_folder).toPandas()
    assert len(result) >= 100
    assert (result["predicted_imdb_id"] == result["answered_imdb_id"]).mean() >= 0.9
    assert result["confidence"].between(0, 1).all()


def test_models_fall_back_without_training_data(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        raw_revenues=run("a", "2024-03-04", [10] * 7 + [4] * 7, theaters=None),
        movie_documents=[
            document("k", "Paper Kite"),
            document("o", "Other"),
            document("n", None),
        ],
        lookup_responses=[
            answer(1, "2025-03-05", "paper kites re-release", payload("o", "Other")),
            answer(2, "2025-03-05", "", payload("o", "Other")),
        ],
    )
    assert queries.final_gross_forecast(spark, folder).first().predicted_revenue == 70
    assert queries.next_week_forecast(spark, folder).first().predicted_next == 70
    assert queries.significant_drop_risk(spark, folder).first().risk == 0.5
    assert_same_rows(
        queries.title_match_model(spark, folder),
        [("paper kites re-release", "o", "k", 0.25), ("", "o", None, 0.0)],
    )


def test_title_model_disambiguates_same_title_movies_from_past_lookups(spark, tmp_path):
    titles = [f"film {a}{b}" for a in "abcdef" for b in "uvwxyz"]
    documents = [
        document(f"{title} old", title, "2020-01-01", Year="1980") for title in titles
    ]
    documents += [document(f"{title} remake", title, Year="2024") for title in titles]
    responses = [
        answer(n, f"2025-0{2 + n // 30}-02", title, payload(f"{title} old", title))
        for n, title in enumerate(titles)
    ]
    folder = write_data_folder(
        tmp_path, movie_documents=documents, lookup_responses=responses
    )
    predictions_df = queries.title_match_model(spark, folder).select(
        "predicted_imdb_id"
    )
    assert_same_rows(predictions_df, [(f"{title} old",) for title in titles[30:]])


def test_forecast_uses_any_genre_in_training_data(spark, tmp_path):
    rows, documents = [], []
    for n in range(62):
        opening_date = "2023-01-06" if n < 60 else "2024-01-05"
        second_week_revenue = 300 if n % 2 else 100
        rows += run(
            f"r{n}",
            opening_date,
            [100, *[...] * 6, second_week_revenue],
            title=f"Film {n}",
        )
        documents.append(
            document(f"m{n}", f"Film {n}", Genre="Drama, Noir" if n % 2 else "Drama")
        )
    folder = write_data_folder(tmp_path, raw_revenues=rows, movie_documents=documents)
    drama_forecast, noir_forecast = (
        queries.final_gross_forecast(spark, folder).orderBy("id").collect()
    )
    assert noir_forecast.predicted_revenue > 1.2 * drama_forecast.predicted_revenue


def test_recovers_simulated_competition_effect(spark, tmp_path):
    def build_genres(name, genre):
        """Build a genre list where competitors share two genres with the running movie, but not its first."""
        return f"{'Short' if 'rival' in name else 'Long'}, {genre}, Dark {genre}"

    rng = np.random.default_rng(8)
    fridays = [str(day("2024-01-05") + timedelta(weeks=n)) for n in range(40)]
    seasonality = rng.uniform(0.7, 1.3, len(fridays))
    rows, documents = [], []
    for genre in ("Horror", "Comedy", "Drama", "Family"):
        has_competitor = rng.random(len(fridays)) < 0.3
        weekly_levels = 1e9 * np.cumprod(
            np.where(has_competitor, 0.8, 1) * seasonality * 0.9
        )
        daily_revenue = np.repeat(weekly_levels, 7) * rng.uniform(
            0.9, 1.1, 7 * len(fridays)
        )
        releases = {
            genre: run(
                genre, fridays[0], daily_revenue.round(), title=genre, theaters="50"
            )
        }
        for week in np.flatnonzero(has_competitor):
            name = f"{genre} rival {week}"
            releases[name] = run(name, fridays[week], [5], title=name, theaters="3000")
        rows += sum(releases.values(), [])
        documents += [
            document(name, name, Genre=build_genres(name, genre)) for name in releases
        ]
    folder = write_data_folder(tmp_path, raw_revenues=rows, movie_documents=documents)
    overall = queries.competition_effect(spark, folder).where("genre IS NULL").first()
    assert overall.revenue_lost == pytest.approx(0.2, abs=0.02)
    assert (
        0.15
        < overall.revenue_lost_low
        < overall.revenue_lost
        < overall.revenue_lost_high
        < 0.25
    )

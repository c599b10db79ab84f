"""Tests comparing iterative and approximate analyses with brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.analytics import queries, talent, sketches
from marquee.matching.queries import fuzzy_title_match
from marquee.plans.models import Models
from marquee.sources.scratch import materialize
from marquee.sqltext import statement
from tests.brute_force import backfitted_index, edit_distance, pairwise_influence
from tests.compare import assert_same_rows, run_sql
from tests.rows import document, raw, write_data_folder


def test_fuzzy_match_equals_all_pairs_search(spark, odd_folder):
    movies = (
        run_sql(odd_folder, statement("dim_movies"))
        .select("imdb_id, clean_title")
        .fetchall()
    )
    staged_titles = (
        run_sql(odd_folder, statement("fetch_list")).select("clean_title").fetchall()
    )
    expected = []
    for title in {t for (t,) in staged_titles if t and len(t) >= 5} - {
        t for _, t in movies
    }:
        candidates = [
            (edit_distance(title, t, 2), imdb_id, t)
            for imdb_id, t in movies
            if t is not None
        ]
        if matches := sorted(match for match in candidates if match[0] <= 2):
            expected.append(
                (title, matches[0][1], matches[0][2], matches[0][0], len(matches))
            )
    assert expected
    assert_same_rows(fuzzy_title_match(spark, odd_folder), expected)


def test_fuzzy_match_counts_duplicate_titles_and_skips_short_titles(spark, tmp_path):
    titles = {"b": "Harbor", "a": "Harbor", "c": "Harborss", "d": "Kite"}
    folder = write_data_folder(
        tmp_path,
        raw_revenues=[
            raw(t, "2025-01-01", title=t) for t in ["Harbro", "Kites", "Kit", "Harbor"]
        ],
        movie_documents=[document(*movie) for movie in titles.items()],
    )
    assert_same_rows(
        fuzzy_title_match(spark, folder),
        [("harbro", "a", "harbor", 2, 2), ("kites", "d", "kite", 1, 1)],
    )


def test_influence_matches_pairwise_pagerank(spark, tmp_path):
    rng = np.random.default_rng(7)
    teams = [
        {f"P{n}" for n in rng.integers(0, 60, size)} for size in rng.integers(1, 6, 40)
    ]
    teams += (
        [team | {"Star"} for team in teams[:15]]
        + [{"Duo A", "Duo B"}] * 3
        + [{"Alone"}]
    )
    teams += [{f"P{n}" for n in range(30, 150)}, {f"P{n}" for n in range(100, 170)}]
    documents = [
        document(
            f"m{n}", "Any", Director=f"{min(team)}, N/A", Actors=" , ".join([*team, ""])
        )
        for n, team in enumerate(teams)
    ]
    folder = write_data_folder(
        tmp_path, movie_documents=[*documents, document("nobody", "Any")]
    )
    assert_same_rows(
        queries.talent_influence(spark, folder), pairwise_influence(teams, 20)
    )


def test_influence_avoids_pair_explosion_for_large_overlapping_casts(
    spark, tmp_path, monkeypatch
):
    shared_actors = [f"P{n}" for n in range(3000)]
    materialized_counts = []
    casts = [
        [*shared_actors, "Lead"],
        [*shared_actors, "Other lead"],
        *([p, f"{p} partner"] for p in shared_actors),
    ]
    documents = [
        document(f"m{n}", "Any", Actors=",".join(cast)) for n, cast in enumerate(casts)
    ]

    def materialize_and_record_count(df):
        materialized_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(talent, "materialize", materialize_and_record_count)
    movies_df = Models(
        spark, write_data_folder(tmp_path, movie_documents=documents)
    ).movies
    counts_df = talent.influence(movies_df, steps=0).groupBy("partner_count").count()
    assert_same_rows(counts_df, [(3002, 3000), (3000, 2), (1, 3000)])
    assert min(materialized_counts) == 4
    assert max(materialized_counts) == sum(map(len, casts))


def test_day_index_matches_row_level_backfitting(spark, odd_folder):
    days_pdf = run_sql(odd_folder, statement("run_days")).df()
    assert_same_rows(
        queries.market_day_index(spark, odd_folder), backfitted_index(days_pdf, 10)
    )


@pytest.mark.parametrize("data", ["odd_folder", "medium_folder"])
def test_comparable_releases_have_high_nearest_neighbor_recall(spark, request, data):
    folder = request.getfixturevalue(data)
    weeks_pdf = run_sql(folder, statement("release_weeks")).filter("run_week <= 4").df()
    profiles_pdf = np.log(
        weeks_pdf.pivot(index="id", columns="run_week", values="revenue").dropna()
    )
    distances = np.linalg.norm(
        profiles_pdf.values[:, None] - profiles_pdf.values[None], axis=2
    )
    np.fill_diagonal(distances, np.inf)

    actual_pdf = queries.comparable_releases(spark, folder).toPandas()
    actual_pdf = actual_pdf.sort_values(["id", "distance", "comparable_id"])
    release_idx, neighbor_idx = (
        profiles_pdf.index.get_indexer(actual_pdf[name])
        for name in ("id", "comparable_id")
    )
    assert list(actual_pdf["position"]) == [1, 2, 3, 4, 5] * len(profiles_pdf)
    assert np.allclose(actual_pdf["distance"], distances[release_idx, neighbor_idx])
    assert (
        actual_pdf["distance"] <= np.sort(distances, axis=1)[release_idx, 4] + 1e-12
    ).mean() >= 0.9


@pytest.mark.parametrize("data", ["odd_folder", "medium_folder"])
def test_approx_distinct_releases_are_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    exact_rows = run_sql(folder, statement("exact_distinct_releases")).fetchall()
    rows = queries.approx_distinct_releases(spark, folder).collect()
    estimates = {(row.distributor, row.year): row for row in rows}
    assert len(rows) == len(exact_rows)
    for distributor, year, row_count, release_count in exact_rows:
        row = estimates[distributor, year]
        group_columns = ["distributor"] * (distributor is not None) + ["year"] * (
            year is not None
        )
        assert (row.level, row.row_count) == (
            "_".join(group_columns) or "all",
            row_count,
        )
        assert abs(row.release_estimate - release_count) <= max(0.05 * release_count, 2)


def test_sketches_from_separate_loads_are_mergeable(spark, odd_folder):
    raw_df = Models(spark, odd_folder).raw
    is_even = F.dayofmonth("ingestion_timestamp") % 2 == 0
    even_df, odd_df = (
        sketches.release_sketches(raw_df.where(predicate))
        for predicate in (is_even, ~is_even)
    )
    assert_same_rows(
        sketches.estimate_distinct_releases(even_df.union(odd_df)),
        sketches.estimate_distinct_releases(sketches.release_sketches(raw_df)),
    )


@pytest.mark.parametrize("data", ["odd_folder", "medium_folder"])
def test_theater_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    staged = run_sql(folder, statement("stage_revenue"))
    valid_pdf = staged.filter(
        "theaters > 0 AND revenue IS NOT NULL AND distributor IS NOT NULL"
    ).df()
    revenue_per_theater = valid_pdf["revenue"] / valid_pdf["theaters"]
    groups = dict(list(revenue_per_theater.groupby(valid_pdf["distributor"]))) | {
        None: revenue_per_theater
    }
    rows = queries.approx_theater_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups.pop(row.distributor)
        assert row.row_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values == estimate).any()
            assert (values <= estimate).mean() >= quantile - 0.005
            assert (values < estimate).mean() <= quantile + 0.005

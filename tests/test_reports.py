"""Tests for the parameters of reports, models and data quality checks."""

from datetime import timedelta
from decimal import Decimal

import pytest

from marquee.plans.daily import daily_fact
from marquee.plans.enrichment import classify_responses, build_movie_history
from marquee.plans.models import Models
from marquee.plans.weekly import weekly_rollup
from marquee.quality.checks import MART_CHECKS, Check, find_failing_rows, run_checks
from marquee.quality.freshness import check_current_freshness, build_freshness_history
from marquee.reports import queries
from marquee.reports.rankings import get_period_start, get_top_titles
from marquee.reports.takings import get_revenue_source
from tests.compare import assert_matches_statement, assert_same_rows, collect_rows
from tests.rows import (
    answer,
    at,
    day,
    document,
    make_df,
    payload,
    run,
    write_data_folder,
)

QUOTED_TITLE = '"Kite" O\'Hara'


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("reports"),
        raw_revenues=[
            *run("q", "2024-12-28", [1, 2, 3, 4, 5], title=QUOTED_TITLE),
            *run("t", "2024-10-01", [2 * 10**8], title="Twin", distributor="Large"),
        ],
        movie_documents=[
            document("q", QUOTED_TITLE),
            document("t1", "Twin"),
            document("t2", "Twin"),
        ],
    )


def test_movie_reports_handle_quoted_titles_and_sort_series(spark, folder):
    daily_df = queries.movie_daily_series(spark, folder, QUOTED_TITLE)
    assert [row.revenue for row in daily_df.collect()] == [1, 2, 3, 4, 5]
    weekly_df = queries.movie_weekly_series(spark, folder, QUOTED_TITLE).select(
        "year", "week_of_year_iso"
    )
    assert collect_rows(weekly_df) == [(2024, 1), (2024, 52), (2025, 1)]
    assert collect_rows(
        queries.movie_summary(spark, folder, QUOTED_TITLE).select("total_revenue")
    ) == [(15,)]
    assert queries.movie_summary(spark, folder, "' OR ''='").isEmpty()


def test_period_category_and_limit_are_configurable(spark, folder):
    last_month_df = queries.top_titles_by_period(spark, folder, ["last_month"], limit=1)
    assert_same_rows(
        last_month_df.select("title", "total_revenue"),
        [(QUOTED_TITLE, Decimal("5.00"))],
    )
    assert queries.top_titles_all_time(spark, folder, limit=1).count() == 1
    assert queries.revenue_trend(spark, folder, period_days=2).count() == 3
    assert queries.revenue_trend(spark, folder, category="Minor").count() == 5
    medium_trend_df = queries.revenue_trend_by_category(
        spark, folder, [30, 100], "Medium"
    )
    assert_same_rows(
        medium_trend_df.select("period_days", "revenue_date"),
        [(100, day("2024-10-01"))],
    )


def test_period_start_handles_leap_day_and_rejects_unknown_period():
    assert get_period_start("last_year", day("2024-02-29")) == day("2023-02-28")
    with pytest.raises(ValueError, match="period"):
        get_period_start("ever", day("2024-02-29"))


def test_same_title_movies_can_be_ranked_separately(spark, folder):
    revenue_source = get_revenue_source(spark, folder)
    ranked_df = get_top_titles(
        revenue_source.rows(), revenue_source.movies(), limit=2, merge_namesakes=False
    )
    assert collect_rows(ranked_df.select("position", "imdb_id")) == [
        (1, "t1"),
        (2, "t2"),
    ]


def test_iso_year_rollup_does_not_split_week_at_year_boundary(spark, folder):
    models = Models(spark, folder).of_title(QUOTED_TITLE)
    weeks_df = weekly_rollup(models.staged, models.movies, iso_year=True)
    assert_same_rows(
        weeks_df.select("year", "week_of_year_iso", "days_in_week"),
        [(2024, 52, 2), (2025, 1, 3)],
    )


def test_skew_handling_does_not_change_results(spark, odd_folder, many_blocks):
    models = Models(spark, odd_folder, reuse=True)
    fact_df = daily_fact(models.staged, models.movies, crowded_above=9)
    assert_matches_statement(fact_df, "daily_fact", odd_folder)
    history_df = build_movie_history(
        models.documents, classify_responses(models.responses), crowded_above=1
    )
    assert_matches_statement(history_df, "movie_history", odd_folder)


def test_checks_count_and_extract_failures_and_tolerate_invalid_checks(spark):
    rows = [("a", 1), ("a", 0), ("z", -1), (None, None), (None, 2)]
    tables = {
        "fact": make_df(spark, rows, "k string, v int"),
        "dim": make_df(spark, [("a",)], "k string"),
    }
    expected = {
        Check("fact", "k", "unique"): (1, rows[:2]),
        Check("fact", "k", "not_null"): (2, rows[3:]),
        Check("fact", "v", "positive_value"): (2, rows[1:3]),
        Check("fact", "k", "relationships", "dim"): (1, rows[2:3]),
        Check("dim", "k", "unique"): (0, []),
    }
    invalid_checks = [
        Check("dim", "gone", "unique"),
        Check("fact", "k", "positive_value"),
    ]
    assert_same_rows(
        run_checks([*invalid_checks, *expected], tables),
        [(c.table, c.column, c.rule, None, False) for c in invalid_checks]
        + [(c.table, c.column, c.rule, n, n == 0) for c, (n, _) in expected.items()],
    )
    for check, (_, failing_rows) in expected.items():
        assert_same_rows(find_failing_rows(check, tables), failing_rows)


def test_json_with_trailing_text_is_rejected_in_responses_and_documents(
    spark, tmp_path
):
    suffixes = [" ", ",{}]", ",null] <html>", ',{"_seal":""}]', ",{}", "]"]
    bodies = [payload(f"m{n}", "Kite") + suffix for n, suffix in enumerate(suffixes)]
    folder = write_data_folder(
        tmp_path,
        movie_documents=[
            (f"m{n}", body, day("2025-01-01")) for n, body in enumerate(bodies)
        ],
        lookup_responses=[
            answer(n, "2025-01-01", "kite", body) for n, body in enumerate(bodies)
        ],
    )
    models = Models(spark, folder)
    outcomes = [row.outcome for row in classify_responses(models.responses).collect()]
    assert outcomes == ["found", *["failed"] * 5]
    assert collect_rows(models.movies.select("imdb_id")) == [("m0",)]


def test_whole_calendar_contains_every_date(spark, folder):
    calendar_df = queries.whole_calendar(spark, folder)
    totals_df = calendar_df.selectExpr("count(DISTINCT date)", "sum(release_count)")
    assert collect_rows(totals_df) == [(11_322, 6)]


def test_check_definitions():
    assert len(set(MART_CHECKS)) == 58
    with pytest.raises(ValueError, match="valid"):
        Check("fact", "k", "relationships")


def test_freshness_thresholds_are_configurable_and_inclusive(spark):
    timestamps = [
        (at("2025-01-01 08:00"),),
        (at("2025-01-04 08:00:00.000001"),),
        (None,),
    ]
    df = make_df(spark, timestamps, "written timestamp_ntz")
    history_df = build_freshness_history(df, "written", at("2025-01-05 08:00")).orderBy(
        "checked_at"
    )
    assert [row.status for row in history_df.collect()] == [
        "pass",
        "warn",
        "error",
        "pass",
    ]
    now = at("2025-01-04 10:00")
    assert (
        check_current_freshness(df, "written", now, timedelta(hours=1)).first().status
        == "warn"
    )
    assert (
        check_current_freshness(df.limit(0), "written", now).first().status == "error"
    )

"""Query tests on small inputs with hand-computed results, covering ties, nulls and limits."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from marquee.catalog import discover_queries
from tests.compare import assert_same_rows, collect_rows
from tests.rows import answer, document, payload, raw, run, write_data_folder

FRIDAY = "2024-03-01"
SATURDAY = "2024-03-02"
NEXT_FRIDAY = "2024-03-08"
GAP = [...] * 6
KITE = document("k", "Paper Kite", Released=FRIDAY)


def make_weekly_reports(release_id, *revenues, **overrides):
    """Build one raw row per revenue value, dated on consecutive Fridays."""
    daily_revenues = [value for revenue in revenues for value in (revenue, *GAP)]
    return run(release_id, FRIDAY, daily_revenues, **overrides)


def make_full_week_reports(release_id, *revenues):
    return run(release_id, FRIDAY, [revenue for revenue in revenues for _ in range(7)])


def key(text):
    return md5(text.encode()).hexdigest()


def example(rows, expected, movies=(), responses=(), **options):
    tables = {
        "raw_revenues": rows,
        "movie_documents": movies,
        "lookup_responses": responses,
    }
    return tables, options, expected


REPORTS = {
    "date_bounds": example(
        [
            raw("a", "1970-01-01", "N/A"),
            raw("a", FRIDAY),
            raw(None, "2030-01-01"),
            raw("b", None),
        ],
        [("1970-01-01", FRIDAY)],
    ),
    "revenue_calendar": example(
        [
            raw("a", "2024-02-29", "5"),
            raw("a", SATURDAY, "N/A"),
            raw("b", "1999-12-31"),
        ],
        [
            (key(iso_date), iso_date, 2024, *date_parts, 1, 60 + n, 9, 9, n == 2, *rest)
            for n, (iso_date, date_parts, rest) in enumerate(
                [
                    ("2024-02-29", (2, 29, 4), ("February", "Thursday", 2024, 4, 1, 5)),
                    (FRIDAY, (3, 1, 5), ("March", "Friday", 2025, 1, 0, 0)),
                    (SATURDAY, (3, 2, 6), ("March", "Saturday", 2025, 1, 1, 0)),
                ]
            )
        ],
    ),
    "distributor_share": example(
        [
            raw("a", FRIDAY, "30", "Twin", distributor="West"),
            raw("b", FRIDAY, "20", distributor="east"),
            raw("c", FRIDAY, "20", distributor="South"),
            raw("d", FRIDAY, "999", "No Movie", distributor="east"),
            raw("e", FRIDAY, "999", distributor=None),
        ],
        [(1, "West", 60, 2, 0.75), (2, "South", 20, 1, 0.25)],
        [KITE, document("t1", "Twin"), document("t2", "Twin")],
        limit=2,
    ),
    "distributor_details": example(
        [
            *run("a", FRIDAY, [10**8, 1, "N/A"], distributor="West"),
            raw("b", FRIDAY, str(10**8), distributor="east"),
            raw("c", FRIDAY, str(10**8), distributor="South"),
        ],
        [
            (1, "West", 1, FRIDAY, "2024-03-03", 10**8 + 1, 50_000_000.5, "Medium"),
            (2, "South", 1, FRIDAY, FRIDAY, 10**8, 10**8, "Minor"),
        ],
        limit=2,
    ),
    "title_list": example(
        [],
        [(1, "Zed"), (2, "apple"), (3, "Élan"), (4, None)],
        [
            *(
                document(f"m{n}", t)
                for n, t in enumerate(["Élan", "apple", None, "Zed", "apple"])
            ),
            document("x", "Series", Year="2001-2004"),
        ],
    ),
    "movie_history": example(
        [],
        [
            (
                "k",
                1,
                "Kite",
                None,
                1,
                None,
                "2025-03-01T00:00:00",
                "2025-03-03T00:00:00",
            ),
            (
                "k",
                2,
                "Kite",
                None,
                2,
                None,
                "2025-03-03T00:00:00",
                "2025-03-04T00:00:00",
            ),
            ("k", 3, "Kite", None, 1, None, "2025-03-04T00:00:00", None),
        ],
        [document("k", "Kite", imdbVotes="1")],
        [
            answer(n, f"2025-03-0{day}", "kite", payload("k", "Kite", imdbVotes=votes))
            for n, (day, votes) in enumerate([(2, "1"), (3, "9"), (3, "2"), (4, "1")])
        ],
    ),
}

MARKET = {
    "daily_chart": example(
        [
            *(raw(name, FRIDAY, "5") for name in "abcdefghijk"),
            *(
                raw("k", SATURDAY, "3"),
                raw("z", SATURDAY, "1"),
                raw("a", SATURDAY, "0"),
            ),
        ],
        [
            *(
                (FRIDAY, n, r, "Paper Kite", 5, 1 / 11, None)
                for n, r in enumerate("abcdefghij", 1)
            ),
            (SATURDAY, 1, "k", "Paper Kite", 3, 0.75, 11),
            (SATURDAY, 2, "z", "Paper Kite", 1, 0.25, None),
        ],
    ),
    "weekend_chart": example(
        [
            *run("a", FRIDAY, [4, 3, 3, 99, ..., ..., 99, 5]),
            *make_weekly_reports("b", 10, ..., 7, theaters=None),
            raw("c", SATURDAY, "9"),
        ],
        [
            (FRIDAY, "a", 10, 10, 1, 1, None),
            (FRIDAY, "b", 10, None, 1, 1, None),
            (FRIDAY, "c", 9, 10, 3, 1, None),
            (NEXT_FRIDAY, "a", 5, 10, 1, 2, -0.5),
            ("2024-03-15", "b", 7, None, 1, 2, None),
        ],
    ),
    "fiscal_rollup": example(
        [*run("a", "2024-02-29", [1, 2, 4]), raw("b", FRIDAY, "N/A", distributor=None)],
        [
            (3, 2024, 4, "Minor", 1, 0, 1),
            (3, 2025, 1, "Minor", 6, 4, 1),
            (3, 2025, 1, "Unknown", 0, 0, 1),
            (2, 2024, 4, None, 1, 0, 1),
            (2, 2025, 1, None, 6, 4, 2),
            (1, 2024, None, None, 1, 0, 1),
            (1, 2025, None, None, 6, 4, 2),
            (0, None, None, None, 7, 4, 2),
        ],
    ),
    "market_concentration": example(
        [
            raw(d, SATURDAY, n, distributor=d)
            for d, n in zip("bCdefg", "332110", strict=True)
        ],
        [(FRIDAY, 10, 5, "C", 0.3, 0.9, 0.24)],
    ),
    "rolling_distributor_trend": example(
        [*run("a", FRIDAY, [1, *[...] * 5, 2, 4]), raw("a", "2025-03-01", "3")],
        [
            ("North", FRIDAY, 1, 1, 1, 0, None),
            ("North", "2024-03-07", 2, 3, 3, 0, None),
            ("North", NEXT_FRIDAY, 4, 6, 7, 0, None),
            ("North", "2025-03-01", 3, 3, 3, 1, 2),
        ],
    ),
    "distributor_class_history": example(
        run("a", FRIDAY, [10**8, 1, "N/A", -1]),
        [
            ("North", FRIDAY, SATURDAY, "Minor", 10**8),
            ("North", SATURDAY, "2024-03-04", "Medium", 10**8 + 1),
            ("North", "2024-03-04", None, "Minor", 10**8),
        ],
    ),
    "talent_revenue": example(
        [raw("a", FRIDAY, "5", "One"), raw("b", FRIDAY, "5", "Two")],
        [("Ada", "director", 2, 10, "m1", 7), ("Ada", "actor", 1, 0, "m3", None)],
        [
            document("m2", "Two", Director="Ada, Ada", imdbRating="6.0"),
            document("m1", "One", Director=" Ada", Actors="N/A", imdbRating="8.0"),
            document("m3", "Three", Actors="Ada,"),
        ],
    ),
    "rating_revenue_profile": example(
        [
            raw(t, FRIDAY, str(n), t)
            for t, n in zip("abcdef", [1, 10, 100, 500, 7, 0], strict=True)
        ],
        [(2025, "R", 4, 55, 5, -1), (2025, None, 1, 7, None, None)],
        [
            *(
                document(t, t, Rated="R", imdbRating=r)
                for t, r in ("a6", "b5", "c4", "dx", "f9")
            ),
            document("e", "e"),
        ],
    ),
    "performance_transitions": example(
        make_weekly_reports("a", 1000, 1000, 500, 400, 100),
        [
            ("Opening Week", "Opening", "Moderate Drop", 1, 1),
            ("Early Weeks", "Moderate Drop", "Moderate Drop", 1, 0.5),
            ("Early Weeks", "Moderate Drop", "Significant Drop", 1, 0.5),
            ("Early Weeks", "Significant Drop", "Unknown", 1, 1),
        ],
        [KITE],
    ),
}

RELEASES = {
    "theatrical_runs": example(
        [
            *make_weekly_reports("a", 1, ..., 2),
            raw("b", FRIDAY, "4"),
            raw("b", "2024-03-30", "N/A"),
        ],
        [
            ("paper kite", 1, FRIDAY, "2024-03-15", 2, 13, 2, 7),
            ("paper kite", 2, "2024-03-30", "2024-03-30", 1, 0, 1, None),
        ],
    ),
    "rerelease_revenue": example(
        [
            raw("a", FRIDAY, "5"),
            raw("b", FRIDAY, "3", "Paper Kite IMAX Re-release"),
            raw("c", FRIDAY, "2", "Paper Kite 3D"),
            raw("d", FRIDAY, "9", "Plain imax"),
        ],
        [("paper kite", 3, 5, 3, 2, 0.5)],
    ),
    "release_weeks": example(
        run("a", "2024-02-29", [0, 1, *[...] * 5, 2])
        + run("a", "2024-03-21", [4], theaters=None),
        [
            ("a", 1, FRIDAY, FRIDAY, 3, 2, 10, 3),
            ("a", 3, FRIDAY, "2024-03-15", 4, 1, None, 7),
        ],
    ),
    "opening_and_legs": example(
        run("a", FRIDAY, [10, *[...] * 5, 40, 40, 10]),
        [("a", FRIDAY, 50, 100, 2, "2024-03-07", 6, 7)],
    ),
    "decay_curve": example(
        [
            *make_weekly_reports("a", 10, 2, theaters="600"),
            *make_weekly_reports("b", 10, 6, theaters="900"),
            *make_weekly_reports("c", 10, theaters="900"),
            *make_weekly_reports("d", 10, theaters="599"),
            *make_weekly_reports("e", 10, theaters=None),
        ],
        [
            ("wide", 1, 3, 1, 1, 1, 1),
            ("wide", 2, 2, 2 / 3, 0.2, 0.2, 0.6),
            ("limited", 1, 1, 1, 1, 1, 1),
            ("unknown", 1, 1, 1, 1, 1, 1),
        ],
    ),
    "decay_fit": example(
        [
            *make_full_week_reports("a", 8, 4, ..., 1),
            *make_full_week_reports("b", 3, 3, 3),
            *make_full_week_reports("c", 9, 8, 7)[:-1],
        ],
        [("a", 3, 56, 0.5, 1), ("b", 3, 21, 1, None)],
    ),
    "revenue_anomalies": example(
        make_weekly_reports("a", 4, 37, 9)
        + make_weekly_reports("b", 4, 36, 9)
        + make_weekly_reports("c", 9, 2, 16)
        + make_weekly_reports("d", 8, 2, 16),
        [
            ("a", NEXT_FRIDAY, 37, 4, 9, 6, "spike"),
            ("c", NEXT_FRIDAY, 2, 9, 16, 12, "dip"),
        ],
    ),
    "missing_day_fill": example(
        run("a", FRIDAY, [0, ..., "N/A", 10, *GAP, ..., 5, "N/A"]),
        [
            ("a", SATURDAY, 2, 10 / 3, "absent"),
            ("a", "2024-03-03", 2, 20 / 3, "unreadable"),
        ],
    ),
}

MATCHING = {
    "unmatched_titles": example(
        [
            raw("a", FRIDAY),
            *run("b", FRIDAY, [1, 2], title="Paper-Kite"),
            raw("c", FRIDAY, "N/A", None),
            raw("d", FRIDAY, "4", "Other"),
        ],
        [
            ("paper-kite", 1, 2, 3, "punctuation", "j"),
            (None, 1, 1, None, "no_title", None),
            ("other", 1, 1, 4, "no_movie", None),
        ],
        [KITE, document("j", "Paperkite")],
    ),
    "title_collisions": example(
        run("a", FRIDAY, [5, "N/A"], title="Twin"),
        [("twin", 3, "B,a,c", 2, 4, 10), ("idle", 2, "x,y", 0, 0, 0)],
        [
            KITE,
            *(document(m, "Twin") for m in "caB"),
            *(document(m, "Idle") for m in "xy"),
        ],
    ),
    "resolve_title_collisions": example(
        run("a", "2024-03-05", [5, 6]),
        [("a", "paper kite", 3, "2024-03-05", "j", -4, 11)],
        [
            KITE,
            document("j", "Paper Kite", Released="09 Mar 2024"),
            document("a", "Paper Kite"),
        ],
    ),
    "title_identity_groups": example(
        [
            *(
                raw("b", FRIDAY),
                raw("c", FRIDAY, title="Kyte"),
                raw("c", SATURDAY, title="Kytes"),
            ),
            *(raw("a", FRIDAY, title="Kytes"), raw("k", FRIDAY, title=None)),
        ],
        [*((release, "a", 3, 3, 1) for release in "abc"), ("k", "k", 1, 0, 0)],
        [KITE],
        [answer(1, "2025-03-02", "kyte", payload("k", "Paper Kite"))],
    ),
    "distributor_aliases": example(
        [
            raw(d, FRIDAY, "6e7", distributor=d)
            for d in ("new  line ", "New Line", "New-Line")
        ],
        [
            ("new  line ", "New Line", 2, 12 * 10**7, "Medium", True),
            ("New Line", "New Line", 2, 12 * 10**7, "Medium", True),
            ("New-Line", "New-Line", 1, 6 * 10**7, "Minor", False),
        ],
    ),
}

AUDITS = {
    "orphan_keys": example(
        [
            *run("a", FRIDAY, [1, 2]),
            raw("b", FRIDAY, "4", "Gone"),
            raw("c", FRIDAY, "8", "Same"),
        ],
        [
            ("daily_fact", key("k-2025-03-01"), "k", key("k-2025-03-02"), 2, 3),
            ("weekly_fact", key("k-2025-03-01"), "k", key("k-2025-03-02"), 1, 3),
            ("daily_fact", key("g-2025-03-01"), "g", None, 1, 4),
            ("weekly_fact", key("g-2025-03-01"), "g", None, 1, 4),
        ],
        [KITE, document("g", "Gone"), document("s", "Same")],
        [
            answer(1, "2025-03-02", "paper kite", payload("k", "Paper Kite")),
            answer(2, "2025-03-02", "gone", payload("g", "Gone", Year="N/A")),
            answer(3, "2025-03-01 10:00", "same", payload("s", "Same")),
        ],
    ),
    "raw_key_repeats": example(
        [
            *[raw("a", FRIDAY, "N/A")] * 2,
            *(raw("b", FRIDAY, "1"), raw("b", FRIDAY, "4"), raw("single", FRIDAY)),
            *(raw("c", FRIDAY, "1"), raw("c", FRIDAY, "1.0", loaded="2025-03-11")),
            *[raw(None, FRIDAY)] * 2,
        ],
        [
            ("a", FRIDAY, 2, 1, 1, "copy", None),
            ("b", FRIDAY, 2, 1, 2, "conflict", 3),
            ("c", FRIDAY, 2, 2, 2, "restated", 0),
        ],
    ),
    "raw_column_profile": example(
        [
            raw("a", FRIDAY, " ", "🙂é", "1e3", None),
            raw(None, FRIDAY, "$5", "", "1e3", None),
        ],
        [
            ("2025-03-01", "id", 2, 1, 0, 1, 1, None),
            ("2025-03-01", "title", 2, 0, 1, 2, 2, None),
            ("2025-03-01", "revenue", 2, 0, 1, 2, 2, 2),
            ("2025-03-01", "theaters", 2, 0, 0, 1, 3, 0),
            ("2025-03-01", "distributor", 2, 2, 0, 0, None, None),
        ],
    ),
    "load_delay_profile": example(
        [
            *(
                raw(f"r{n}", "2024-03-05", loaded=f"2024-03-0{n} 23:00")
                for n in (4, 6, 7, 9)
            ),
            raw("r6", "2024-03-05", loaded="2025-01-01"),
        ],
        [("North", 4, 2, 1, 4, 4)],
    ),
    "layer_reconciliation": example(
        [
            *[raw("a", FRIDAY, "5")] * 2,
            *(raw("b", FRIDAY, "3", "Other"), raw(None, FRIDAY), raw("c", None)),
            raw("a", "1999-01-01", "7"),
        ],
        [
            (2024, 4, 1, 2, 8, 3, 13, 3, 10),
            (1999, 1, 0, 1, 7, 2, 14, 14, 0),
            (None, 1, 1, 0, 0, 0, 0, 0, 0),
        ],
        [KITE, document("j", "Paper Kite")],
    ),
    "box_office_reconciliation": example(
        [
            raw(t, FRIDAY, n, t)
            for t, n in zip("abcd", ["105", "105.01", "94", "5"], strict=True)
        ],
        [
            ("a", "a", 100, 105, 5, "agrees"),
            ("b", "b", 100, 105.01, 5.01, "over"),
            ("c", "c", 100, 94, -6, "under"),
            ("d", "d", 0, 5, 5, "unknown"),
            ("e", "e", 100, None, None, "unknown"),
        ],
        [document(t, t, BoxOffice="$0" if t == "d" else "$100") for t in "abcde"],
    ),
}

EXAMPLES = REPORTS | MARKET | RELEASES | MATCHING | AUDITS


def _normalize_rows(rows):
    """Convert numbers to floats and dates to ISO strings for comparison with the expected rows."""

    def normalize_value(value):
        if isinstance(value, date):
            return value.isoformat()
        return float(value) if isinstance(value, int | Decimal) else value

    return [tuple(map(normalize_value, row)) for row in rows]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield their futures, keyed by query name."""

    def run_query(name, folder):
        tables, options, _ = EXAMPLES[name]
        return collect_rows(
            discover_queries()[name](
                spark, write_data_folder(folder, **tables), **options
            )
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        _normalize_rows(results[name].result()), _normalize_rows(EXAMPLES[name][2])
    )

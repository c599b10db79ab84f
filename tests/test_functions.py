"""Tests for column expressions using literal inputs and expected values."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions import classes, dates, numbers, titles
from marquee.functions.documents import parse_json_object, listed_names
from marquee.plans.dimensions import build_date_dimension
from tests.compare import assert_matches_statement
from tests.rows import day, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_df(spark, inputs, schema)
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert {case: row[0] for case, row in zip(cases, results, strict=True)} == cases

    return assert_cases


def test_lookup_title(check):
    cases = {
        "Spider-Kite: No Way Up": "spider-kite: no way up",
        "Harbor 2009 Re-release": "harbor",
        "Liner 25 Year Anniversary": "liner",
        "Visitor 45th Anniversary": "visitor",
        "(500) Days of Rain": "500) days of rain",
        "The Heron King (2019)": "the heron king",
        "(Untitled)": "untitled)",
        "Amélie": "am lie",
        "1917": "1917",
        "Night Runner 2049": "night runner",
        "Fox & Kite, Again! 3D": "fox kite, again!",
        "Top Hat  Maverick": "top hat  maverick",
        "Top  Hat": "top hat",
        "HDTV Wars": "",
        None: None,
    }
    check(titles.lookup_title, "title string", cases)


def _reference_clean_title(title):
    def replace_first(pattern, text, replacement=""):
        return re.sub(pattern, replacement, text, count=1, flags=re.ASCII)

    text = replace_first(r"\s*(Re-release|Remaster|IMAX|3D|4K|HD).*\Z", title)
    text = replace_first(r"\s*\d+(\s*(th|st|nd|rd))?\s*(Year\s*)?Anniversary.*\Z", text)
    if not re.fullmatch(r"\(.*\)", text):
        text = replace_first(r"\s*\([^)]*\)\Z", text)
    text = replace_first(r"\s+", replace_first(r"[^\w\s\-:']", text, " "), " ")
    return replace_first(r"\s+(19|20)\d\d\Z", text).strip(" ").lower()


def test_lookup_title_matches_reference_on_random_titles(check):
    fragments = [
        *"  \t\n\r()-:'!$\\É🎈_",
        "Kite",
        "HD",
        "3D",
        "25",
        "th",
        "Year",
        "Anniversary",
        "2019",
    ]
    rng = random.Random(1)
    texts = {"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(5000)}
    check(
        titles.lookup_title,
        "title string",
        {t: _reference_clean_title(t) for t in texts},
    )


def test_movie_title_removes_only_first_special_character(check):
    cases = {
        "Spider-Kite: No Way Up": "spiderkite: no way up",
        "Fox & Kite, Again!": "fox  kite, again!",
        "🎈 Up 🎈": "up 🎈",
        " Plain 2 ": "plain 2",
    }
    check(titles.movie_title, "title string", cases)


def test_read_decimal_rounds_to_cents_or_returns_null(check):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +1e3 ": "1000",
        ".5": "0.5",
        "0e99": "0",
    }
    valid_cases |= {
        "1e-999999999": "0",
        "0." + "0" * 5000 + "1": "0",
        "0" * 60 + "7": "7",
    }
    invalid_inputs = [
        "1,234",
        "$5",
        "",
        "NaN",
        "Infinity",
        "1e16",
        "1e999999999",
        "5\n",
        "9" * 5000,
    ]
    cases = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(numbers.read_decimal, "text string", cases)


def test_read_int_avoids_double_rounding(check):
    cases = {
        "12.7": 13,
        "1e3": 1000,
        "-0.5": -1,
        "2.4999999999999": 2,
        "2147483648": None,
    }
    check(numbers.read_int, "text string", cases)


def test_quotient_in_cents_avoids_double_rounding(check):
    rng = random.Random(2)
    pairs = [(Decimal("125.00"), 25001), (Decimal("0.01"), 2), (Decimal("0.01"), -2)]
    amounts = [Decimal(rng.randint(-9999, 9999)) / 100 for _ in range(999)]
    pairs += [(amount, rng.randint(1, 40)) for amount in amounts]
    cases = {
        (a, b): float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    }
    check(
        numbers.quotient_in_cents,
        "a decimal(38,2), b long",
        cases | {(Decimal(1), 0): None},
    )


def test_read_release_date(check):
    cases = dict.fromkeys(
        ["2021-12-06", "06 Dec 2021", "6 Dec 2021"], date(2021, 12, 6)
    )
    cases |= dict.fromkeys(
        ["31 Feb 2021", "2021", "Dec 2021", "6 DEC 2021", "2021-1-6", "N/A"]
    )
    check(dates.read_release_date, "text string", cases)


def test_fiscal_periods(check):
    cases = {
        day("2023-12-01"): [2023, 4],
        day("2024-02-29"): [2024, 4],
        day("2024-03-01"): [2025, 1],
        day("2024-11-30"): [2025, 3],
    }
    check(
        lambda d: F.array(dates.fiscal_year(d), dates.fiscal_quarter(d)),
        "d date",
        cases,
    )


def test_date_dimension(spark, empty_folder):
    assert (
        assert_matches_statement(build_date_dimension(spark), "dim_dates", empty_folder)
        == 11_322
    )


def test_run_stages(check):
    early = "Early Weeks"
    mid = "Mid Run"
    late = "Late Run"
    cases = {
        1: "Opening Week",
        -3: early,
        2: early,
        4: early,
        5: mid,
        8: mid,
        9: late,
        None: late,
    }
    check(classes.run_stage, "week int", cases)


def test_performance_categories(check):
    schema = "week int, revenue long, next_revenue long"
    cases = {
        (1, 100, 1): "Opening",
        (2, 100, 49): "Significant Drop",
        (2, 100, 50): "Moderate Drop",
        (None, 100, 80): "Moderate Drop",
        (2, 100, 81): "Stable",
        (2, 100, None): "Unknown",
        (2, 0, 5): "Unknown",
    }
    check(classes.performance_category, schema, cases | {(2, 100, 130): "Stable"})
    check(
        lambda *columns: classes.performance_category(*columns, show_growth=True),
        schema,
        cases | {(2, 100, 130): "Growth"},
    )


def test_distributor_categories(check):
    cases = {"100000000": "Minor", "1000000000": "Medium", "1000000000.01": "Major"}
    check(
        lambda text: classes.distributor_category(numbers.read_decimal(text)),
        "t string",
        cases,
    )


def test_parse_json_object_accepts_only_single_valid_object(check):
    # Synthetic inputs that are intentionally invalid.
    invalid_inputs = [
        '{"a":"x"} more',
        '{"a":"x"},{"a":"y"}',
        '[{"a":"x"}]',
        '{"a":"x"}]',
        "{'a':'x'}",
    ]
    cases = {' {"a":"x"}\n': True, "{}": True} | dict.fromkeys(
        [*invalid_inputs, "null", "", None], False
    )
    check(lambda text: parse_json_object(text, ["a"]).isNotNull(), "text string", cases)


def test_listed_names(check):
    check(
        listed_names,
        "text string",
        {"Bo, Cy ,,N/A,Bo": ["Bo", "Cy"], "N/A": [], None: []},
    )

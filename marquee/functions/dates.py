"""Warehouse calendar helpers and strict date parsing."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the date dimension.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 30)

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_YEAR = r"(?!0000)\d{4}"


def as_utc(moment: datetime) -> datetime:
    """Normalize a datetime to naive UTC, the warehouse convention."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def instant(moment: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal that is independent of time zone settings."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def in_calendar(date_col: Column) -> Column:
    """Check whether the date is within the date dimension's range."""
    return date_col.between(CALENDAR_START, CALENDAR_END)


def parse_iso_date(text: Column) -> Column:
    """Parse a date formatted like '2021-12-06'; null if invalid."""
    return F.when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def read_release_date(text: Column) -> Column:
    """Parse a date formatted like '2021-12-06', '06 Dec 2021' or '6 Dec 2021'; null if invalid."""
    parts = F.split(text, " ")
    month = F.array_position(F.lit(list(_MONTHS)), parts[1]).cast("string")
    has_month_name = text.rlike(rf"\A\d\d? (?:{'|'.join(_MONTHS)}) {_YEAR}\z")
    return F.when(
        has_month_name, F.concat_ws("-", parts[2], month, parts[0]).try_cast("date")
    ).otherwise(parse_iso_date(text))


def format_year_month(date_col: Column) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def truncate_to_week(date_col: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_weekend(date_col: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def fiscal_quarter(date_col: Column) -> Column:
    """Return the fiscal quarter. Quarters start in March, June, September and December."""
    return (F.pmod(F.month(date_col) - 3, 12) / 3).cast("int") + 1


def fiscal_year(date_col: Column) -> Column:
    """Return the fiscal year: the next calendar year in Q1-Q3, the same calendar year in Q4."""
    return F.year(date_col) + (fiscal_quarter(date_col) < 4).cast("int")

"""Surrogate keys.

Each key depends only on the natural key, so fact tables compute their date and distributor keys
directly. This avoids two joins, one of them on a heavily skewed column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.dates import in_calendar


def surrogate_key(first_col: str, *other_cols: str) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined by '-'; null if any is null."""
    parts = [F.col(first_col).cast("string")]
    for name in other_cols:
        parts += [F.lit("-"), F.col(name).cast("string")]
    return F.md5(F.concat(*parts))


def date_key(date_col: str) -> Column:
    """Return the date dimension key; null for dates outside the calendar range."""
    return F.when(in_calendar(F.col(date_col)), surrogate_key(date_col))

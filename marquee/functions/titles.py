"""Title and name normalization for matching."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords in a reported title that indicate a reissue or a premium format.
REISSUE_WORDS = ("Re-release", "Remaster")
PREMIUM_WORDS = ("IMAX", "3D", "4K", "HD")
ANNIVERSARY_WORD = "Anniversary"

# Whitespace is listed explicitly because Java's \s also matches the vertical tab.
_WHITESPACE_CHARS = r" \t\n\f\r"
_S = f"[{_WHITESPACE_CHARS}]"

# (pattern, replacement) pairs, applied in order, that normalize a reported title for lookup.
# Each must replace only the first match, so each is anchored to the start or end of the string.
_SUFFIX_STEPS = (
    # Strip an edition keyword and everything after it.
    (rf"{_S}*(?:{'|'.join(REISSUE_WORDS + PREMIUM_WORDS)})[^\n]*\z", ""),
    # Strip '25th Anniversary' or '25 Year Anniversary' and everything after it.
    (
        rf"{_S}*\d+(?:{_S}*(?:th|st|nd|rd))?{_S}*(?:Year{_S}*)?{ANNIVERSARY_WORD}[^\n]*\z",
        "",
    ),
    # Strip a trailing parenthetical, unless the whole title is in parentheses.
    (rf"\A(\([^\n]*\))\z|{_S}*\([^)]*\)\z", "$1"),
)
_CLEANUP_STEPS = (
    # Replace the first character other than \w, whitespace, hyphen, colon or apostrophe.
    (rf"\A([\w{_WHITESPACE_CHARS}\-:']*+)(?s:.)", "$1 "),
    # Collapse the first run of whitespace.
    (rf"\A([^{_WHITESPACE_CHARS}]*+){_S}+", "$1 "),
    # Strip a trailing year.
    (rf"{_S}+(?:19|20)\d\d\z", ""),
)


def _apply_replacements(text: Column, steps: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def lookup_title(title: Column) -> Column:
    """Lowercase a reported title and strip edition, anniversary, parenthetical and year suffixes.

    Most titles need no cleaning, so cheap checks skip the replacements that cannot apply.
    """
    keywords = (*REISSUE_WORDS, *PREMIUM_WORDS, ANNIVERSARY_WORD)
    has_suffix = reduce(or_, map(title.contains, keywords), title.endswith(")"))
    needs_cleanup = ~title.rlike(r"\A[a-zA-Z :'-]*+\z") | title.contains("  ")
    base_title = F.when(
        has_suffix, _apply_replacements(title, _SUFFIX_STEPS)
    ).otherwise(title)
    cleaned = F.when(
        has_suffix | needs_cleanup, _apply_replacements(base_title, _CLEANUP_STEPS)
    ).otherwise(title)
    # This form lets a join's inferred not-null filter check the raw title without cleaning it.
    return F.when(title.isNotNull(), F.coalesce(F.lower(F.trim(cleaned)), F.lit("")))


def movie_title(title: Column) -> Column:
    """Build a movie's revenue join key: lowercase the title and drop its first special character."""
    return F.trim(F.regexp_replace(F.lower(title), r"\A([a-z0-9 ]*+)(?s:.)", "$1"))


def bare_title(clean_title: Column) -> Column:
    """Keep only the ASCII letters and digits of a lowercase title."""
    return F.regexp_replace(clean_title, "[^a-z0-9]+", "")


def classify_showing_type(title: Column) -> Column:
    """Classify a reported title as 'reissue', 'premium' or 'standard' by its keywords."""
    return (
        F.when(title.rlike("|".join((*REISSUE_WORDS, ANNIVERSARY_WORD))), "reissue")
        .when(title.rlike("|".join(PREMIUM_WORDS)), "premium")
        .otherwise("standard")
    )


def normalize_case_and_whitespace(name: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")

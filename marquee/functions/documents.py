"""Parsing helpers for JSON documents from the metadata service."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marquee.schemas import TEXT, build_schema

# The service's placeholder for missing values.
NOT_AVAILABLE = "N/A"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse top-level fields into a struct of strings; null unless `text` is one valid JSON object.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an array
    with a trailing sentinel forces it to parse the whole input. The sentinel holds the input's MD5
    hash, so the input cannot close the array early with a forged sentinel.
    """
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"_seal":"'), F.md5(text), F.lit('"}]')),
        ArrayType(build_schema(**dict.fromkeys([*fields, "_seal"], TEXT))),
        _STRICT_JSON,
    )

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            F.get(parsed, 1)["_seal"] == F.md5(text), parsed[0].dropFields("_seal")
        )

    return F.transform(F.array(items), extract_if_valid)[0]


def listed_names(text: Column) -> Column:
    """Split a comma-separated list, such as cast or genres, into distinct names."""
    names = F.transform(
        F.split(F.coalesce(text, F.lit("")), ","), lambda name: F.trim(name)
    )
    return F.array_except(names, F.lit(["", NOT_AVAILABLE]))

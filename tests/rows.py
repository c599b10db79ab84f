"""Builders for small test inputs. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.inputs import INPUT_SCHEMAS, input_path

day = date.fromisoformat
at = datetime.fromisoformat

RUN_TIME = at("2025-03-20 01:00")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def write_data_folder(path: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), input_path(str(path), name)
        )
    return str(path)


def report(
    release_id: str | None,
    report_date: str | date | None,
    revenue: str | None = "100",
    title: str | None = "Paper Kite",
    theaters: str | None = "10",
    distributor: str | None = "North",
) -> tuple:
    return (
        release_id,
        day(report_date) if isinstance(report_date, str) else report_date,
        title,
        revenue,
        theaters,
        distributor,
    )


def raw(*args: object, loaded: str = "2025-03-10 01:00", **values: str | None) -> tuple:
    return *report(*args, **values), at(loaded)


def feed_row(*args: object, source: str = "main", **values: str | None) -> tuple:
    return *report(*args, **values), source


def run(
    release_id: str, first: str, revenues: Iterable[object], **values: str | None
) -> list[tuple]:
    """Build raw rows for consecutive days starting at `first`; a revenue of `...` skips that day."""
    return [
        raw(release_id, day(first) + timedelta(offset), str(revenue), **values)
        for offset, revenue in enumerate(revenues)
        if revenue is not ...
    ]


def payload(imdb_id: str, title: str | None, **fields: object) -> str:
    base_fields = {
        "Title": title,
        "Year": "2025",
        "imdbID": imdb_id,
        "Response": "True",
    }
    return json.dumps(base_fields | fields)


def document(
    imdb_id: str, title: str | None, updated: str = "2025-03-01", **fields: object
) -> tuple:
    return imdb_id, payload(imdb_id, title, **fields), day(updated)


def answer(
    request_id: int,
    sent_at: str,
    title: str | None,
    body: str | None,
    status: int | None = 200,
) -> tuple:
    return request_id, at(sent_at), title, status, body


NOT_FOUND = json.dumps({"Response": "False", "Error": "No such title."})
QUOTA_EXCEEDED = json.dumps({"Response": "False", "Error": "Request limit reached!"})

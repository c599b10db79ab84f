"""Upserts with schema evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.schemas import build_schema
from marquee.sources.table import SchemaChange, StoredTable


def upsert_with_schema(
    df: DataFrame, table: StoredTable, key_cols: Sequence[str]
) -> SchemaChange:
    """Sync the table to the schema of `df`, then upsert. New columns are null in untouched rows."""
    table.schema = build_schema(**{field.name: field.dataType for field in df.schema})
    schema_change = table.sync_schema()
    table.upsert(df, key_cols)
    return schema_change

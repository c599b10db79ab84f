"""Column-level DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting the optimizer inline it into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`, filling missing columns with null and dropping extra columns."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )

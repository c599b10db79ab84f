"""Ad hoc reports written in Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.models import Models


def query_marts(
    spark: SparkSession, folder: str, text: str, **parameters: object
) -> DataFrame:
    """Register the five marts and `stage_revenue` as temp views by name and run a SQL statement.

    `parameters` are bound to named markers such as `:title`, never interpolated into the SQL.
    """
    models = Models(spark, folder, reuse=True)
    for name, df in (models.marts() | {"stage_revenue": models.staged}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=parameters)

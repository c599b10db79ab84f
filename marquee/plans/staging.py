"""Deduplicate and cast raw reports into one typed row per release and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import read_decimal, read_int
from marquee.functions.titles import lookup_title
from marquee.operators.keyed import latest
from marquee.operators.layout import repartition_by_group_size
from marquee.operators.ordering import SKEW_THRESHOLD
from marquee.operators.sieve import bloom_semi_join

ROW_KEY = ["id", "revenue_date"]

# Deduplication order per release and day: latest ingestion, with ties broken by the greatest strings.
RAW_DEDUP_ORDER = ["ingestion_timestamp", "revenue", "theaters", "title", "distributor"]

_STAGED_NAMES = {
    "revenue": "revenue_text",
    "theaters": "theaters_text",
    "title": "original_title",
}
STAGED_DEDUP_ORDER = [_STAGED_NAMES.get(name, name) for name in RAW_DEDUP_ORDER]


def has_key() -> Column:
    """Check that both the release id and the revenue date are non-null."""
    return F.col("id").isNotNull() & F.col("revenue_date").isNotNull()


def stage(raw: DataFrame) -> DataFrame:
    """Return the latest report per release and day, with a clean title and typed numeric columns.

    Unparseable numbers become null and their rows are kept. Rows with a null key are dropped.
    """
    return cast_to_staging(latest(_select_keyed_reports(raw), ROW_KEY, RAW_DEDUP_ORDER))


def stage_by_month(raw: DataFrame) -> DataFrame:
    """Stage rows for writing: like `stage`, but its single shuffle also partitions by month.

    Each release's rows are clustered together, which keeps files and downstream shuffles small.
    `raw` is read twice, first to count the rows per month.
    """
    return cast_to_staging(
        _deduplicate_by_month(_select_keyed_reports(raw), RAW_DEDUP_ORDER)
    )


def merge_by_month(
    raw: DataFrame, stored_df: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Stage `raw` as in `stage_by_month` and upsert the result into `stored_df`.

    A stored row is unchanged unless a new row ranks higher in the deduplication order. `extra_cols`
    are set on new rows only.
    """
    reports_df = _select_keyed_reports(raw).withColumnsRenamed(_STAGED_NAMES)
    combined_df = stored_df.withColumn("stored", F.lit(True)).unionByName(
        reports_df, allowMissingColumns=True
    )
    derived_cols = {
        name: F.when(F.col("stored"), F.col(name)).otherwise(value)
        for name, value in (_typed_columns() | extra_cols).items()
    }
    return (
        _deduplicate_by_month(combined_df, [*STAGED_DEDUP_ORDER, "stored"])
        .withColumns(derived_cols)
        .drop("stored")
    )


def _select_keyed_reports(raw: DataFrame) -> DataFrame:
    return raw.filter(has_key()).select(*ROW_KEY, *RAW_DEDUP_ORDER)


def _deduplicate_by_month(reports_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    month = F.unix_date(F.trunc("revenue_date", "month"))
    release_counts_df = reports_df.groupBy(month.alias("month"), "id").count()
    month_stats = (
        release_counts_df.groupBy("month").agg(F.sum("count"), F.max("count")).collect()
    )
    if any(max_release_rows > SKEW_THRESHOLD for _, _, max_release_rows in month_stats):
        # This many rows for one release and month are duplicates; drop them first to avoid task skew.
        reports_df = latest(reports_df, ROW_KEY, order_by)
    partitioned_df = repartition_by_group_size(
        reports_df,
        month,
        {month_key: row_count for month_key, row_count, _ in month_stats},
        "id",
    )
    return latest(partitioned_df, [*ROW_KEY, "task"], order_by).drop("task")


def cast_to_staging(reports_df: DataFrame) -> DataFrame:
    """Rename raw columns to their staging names and add the clean title and typed numeric columns."""
    return reports_df.withColumnsRenamed(_STAGED_NAMES).withColumns(_typed_columns())


def _typed_columns() -> dict[str, Column]:
    return {
        "clean_title": lookup_title(F.col("original_title")),
        "revenue": read_decimal(F.col("revenue_text")),
        "theaters": read_int(F.col("theaters_text")),
    }


def compare_with_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare a staged batch with the stored rows by key.

    Adds `old`, the matching stored row if any, and `wins`, which is true if the batch row is new or
    ranks higher in the deduplication order.
    """
    matched_df = bloom_semi_join(stored_df, batch_df, ROW_KEY)
    old_df = matched_df.select(*ROW_KEY, F.struct("*").alias("old"))
    old_sort_key = F.struct(
        *(F.col("old")[name].alias(name) for name in STAGED_DEDUP_ORDER)
    )
    should_upsert = F.isnull("old") | (F.struct(*STAGED_DEDUP_ORDER) > old_sort_key)
    return batch_df.join(old_df, ROW_KEY, "left").withColumn("wins", should_upsert)


def get_affected_values(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct old and new values of `columns` in `compare_with_stored` output."""
    old_values_df = changes_df.filter(F.isnotnull("old")).select(
        *(f"old.{name}" for name in columns)
    )
    return changes_df.select(*columns).union(old_values_df).distinct()


def count_title_forms(raw: DataFrame) -> DataFrame:
    """Return each reported title with its normalized lookup title and row count."""
    counts_df = raw.filter(F.col("title").isNotNull()).groupBy("title").count()
    return counts_df.select(
        "title",
        lookup_title(F.col("title")).alias("clean_title"),
        F.col("count").alias("row_count"),
    )

"""Raw table audits for duplicate keys, unparseable values and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import read_decimal, read_int
from marquee.operators.keyed import latest
from marquee.operators.ordering import compute_cumulative_counts, quantile
from marquee.operators.sieve import find_duplicate_candidates
from marquee.plans.staging import RAW_DEDUP_ORDER, ROW_KEY, has_key
from marquee.schemas import MONEY_TOTAL

_VALUE_COLUMNS = ["title", "revenue", "theaters", "distributor"]


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate raw keys and classify each as 'copy', 'conflict' (in one load) or 'restated'.

    Duplicate keys are rare, so only candidate duplicates are shuffled to compare their versions.
    """
    revenue = read_decimal(F.col("revenue"))
    duplicate_type = (
        F.when(F.col("version_count") == 1, "copy")
        .when(F.col("reports") > F.col("load_count"), "conflict")
        .otherwise("restated")
    )
    return (
        find_duplicate_candidates(raw.filter(has_key()), ROW_KEY)
        .groupBy(*ROW_KEY, "ingestion_timestamp", *_VALUE_COLUMNS)
        .count()
        .groupBy(ROW_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("reports"),
            F.count_distinct("ingestion_timestamp").alias("load_count"),
            F.count_distinct(F.struct(*_VALUE_COLUMNS)).alias("version_count"),
            (F.max(revenue) - F.min(revenue)).cast(MONEY_TOTAL).alias("revenue_spread"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("kind", duplicate_type)
        .select(
            *ROW_KEY,
            "row_count",
            "load_count",
            "version_count",
            "kind",
            "revenue_spread",
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count null, blank, distinct and unparseable values per string column and load month.

    Rows are grouped by value first, so each distinct value is measured and parsed only once.
    """
    load_month = F.trunc(F.col("ingestion_timestamp").cast("date"), "month")
    value_counts = (
        raw.withColumn("load_month", load_month)
        .unpivot("load_month", ["id", *_VALUE_COLUMNS], "column_name", "value")
        .groupBy("load_month", "column_name", "value")
        .count()
    )
    column_name = F.col("column_name")
    value = F.col("value")
    row_count = F.col("count")
    is_unparseable = F.when(
        column_name == "revenue", read_decimal(value).isNull()
    ).when(column_name == "theaters", read_int(value).isNull())
    return value_counts.groupBy("load_month", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.sum(is_unparseable.cast("int") * F.nvl2(value, row_count, F.lit(0))).alias(
            "unreadable_count"
        ),
    )


def compute_load_delays(raw: DataFrame) -> DataFrame:
    """Summarize the delay in days from revenue date to first load, per distributor."""
    first_load = F.min("ingestion_timestamp").cast("date").alias("first_load")
    keyed_df = raw.filter(has_key()).select(*ROW_KEY, *RAW_DEDUP_ORDER)
    deduplicated_df = latest(keyed_df, ROW_KEY, RAW_DEDUP_ORDER, first_load)
    delays = deduplicated_df.withColumn(
        "delay", F.datediff("first_load", "revenue_date")
    )
    return (
        compute_cumulative_counts(delays, ["distributor"], "delay", few_values=True)
        .groupBy("distributor")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("delay") > 1, F.col("count")).otherwise(0)).alias(
                "late_count"
            ),
            quantile("delay", 50).alias("median_delay"),
            quantile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )

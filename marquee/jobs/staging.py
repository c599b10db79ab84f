"""Full and incremental load strategies for the staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.dates import instant
from marquee.operators.columns import align_to_schema
from marquee.plans.staging import (
    ROW_KEY,
    compare_with_stored,
    merge_by_month,
    stage_by_month,
)
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import (
    LOAD_TIMESTAMP_COLUMN,
    Warehouse,
    with_load_timestamp,
)

_COMPARISON_COLUMNS = ["original_title", "revenue", "theaters", "distributor"]

# A full rewrite is cheaper once a batch reaches both this row count and this fraction of the table.
BULK_ROWS = 100_000
_BULK_MERGE_RATIO = 0.2


def rebuild_staging(
    raw: DataFrame, warehouse: Warehouse, run_time: datetime, batch: str | None = None
) -> None:
    """Stage all of `raw` and overwrite the staging table."""
    warehouse.stage_revenue.replace(
        with_load_timestamp(stage_by_month(raw), run_time), batch, dealt=True
    )


def stage_new_days(raw: DataFrame, warehouse: Warehouse, run_time: datetime) -> None:
    """Stage only the raw rows dated after the table's latest revenue date.

    This is the cheapest refresh: the date filter is pushed down, and all later keys are new. It
    misses late-arriving rows and restatements for earlier dates; use `merge_into_staging` for those.
    """
    table = warehouse.stage_revenue
    partitions = table.folders()
    if not partitions:
        rebuild_staging(raw, warehouse, run_time)
        return
    (watermark,) = table.read([max(partitions)]).agg(F.max("revenue_date")).first()
    new_days_df = stage_by_month(raw.filter(F.col("revenue_date") > watermark))
    table.append(with_load_timestamp(new_days_df, run_time), dealt=True)


def try_bulk_merge(
    raw_df: DataFrame, warehouse: Warehouse, run_time: datetime, batch: str
) -> bool:
    """Merge a large batch by rewriting the staging table; return False if the batch is too small.

    The rewrite costs a bounded multiple of the batch size and leaves no deltas to merge on read.
    Replaying a batch that was already bulk merged is a no-op and still returns True.
    """
    table = warehouse.stage_revenue
    if table.has_batch(batch):
        return True
    row_count = raw_df.count()
    if row_count < BULK_ROWS or row_count < _BULK_MERGE_RATIO * table.stored_rows():
        return False
    stored_df = align_to_schema(table.read(), table.schema).drop(
        table.partitioning.column
    )
    merged_df = merge_by_month(
        raw_df, stored_df, **{LOAD_TIMESTAMP_COLUMN: instant(run_time)}
    )
    table.replace(merged_df, batch, dealt=True)
    return True


def stage_and_compare_batch(
    raw_df: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Stage raw rows and compare them with the stored rows in the same monthly partitions."""
    table = warehouse.stage_revenue
    table.sync_schema()
    batch_df = materialize(with_load_timestamp(stage_by_month(raw_df), run_time))
    return materialize(compare_with_stored(batch_df, table.around(batch_df)))


def merge_into_staging(
    raw_df: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Upsert newly loaded raw rows of any date, and return the staged rows with their change type.

    `change` is 'inserted', 'updated' or 'unchanged'. Previous values are returned in `old_revenue`
    and `old_theaters`.
    """
    batch_df = stage_and_compare_batch(raw_df, warehouse, run_time)
    warehouse.stage_revenue.upsert(batch_df.filter("wins"), ROW_KEY)

    old = F.col("old")
    is_unchanged = F.struct(
        *(old[name].alias(name) for name in _COMPARISON_COLUMNS)
    ) == F.struct(*_COMPARISON_COLUMNS)
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return batch_df.select(
        *schemas.STAGE_REVENUE.names,
        change_type.alias("change"),
        old["revenue"].alias("old_revenue"),
        old["theaters"].alias("old_theaters"),
    )

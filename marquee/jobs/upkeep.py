"""Table maintenance for read performance: compact files, merge deltas and prune batch history."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.jobs.ingest import INGEST_PREFIX
from marquee.operators.sieve import count_duplicate_rows
from marquee.sources.table import StoredTable
from marquee.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Number of recent batch IDs each table retains so that replaying them stays idempotent.
MAX_RETAINED_BATCHES = 100

# Tables whose batches are consumed by downstream tables.
_UPSTREAM_TABLES = ("raw_revenues", "enrichment_run", "lookup_ledger")


def tidy(
    warehouse: Warehouse,
    table_names: Sequence[str] = (),
    file_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, list[str]]:
    """Compact the named tables (all by default) and prune their batch history. Rows are unchanged.

    Returns the rewritten partitions per table. Superseded files remain until `retire` is called.
    """
    tables = {
        name: table
        for name, table in vars(warehouse).items()
        if isinstance(table, StoredTable)
        and (name in table_names or not table_names)
        and table.exists()
    }
    rewritten_partitions = {}
    for name in sorted(tables, key=lambda name: name not in _UPSTREAM_TABLES):
        table = tables[name]
        rewritten_partitions[name] = table.compact(file_bytes)
        retained_batch_ids = table.batches()[-MAX_RETAINED_BATCHES:]
        if name not in _UPSTREAM_TABLES:
            for upstream_name in _UPSTREAM_TABLES:
                retained_batch_ids += getattr(warehouse, upstream_name).batches()
        table.forget_batches(
            _get_pending_batches(warehouse, name), set(retained_batch_ids)
        )
        logger.info(
            "rewrote %d partitions of %s", len(rewritten_partitions[name]), name
        )
    return rewritten_partitions


def _get_pending_batches(warehouse: Warehouse, table_name: str) -> set[str]:
    """Return the batches that a downstream table has yet to consume."""
    batches = getattr(warehouse, table_name).batches()
    if table_name == "raw_revenues":
        refresh_log = warehouse.refresh_log
        pending = warehouse.raw_revenues.batches_since(refresh_log)
        return {
            batch
            for batch in pending
            if refresh_log.exists() or batch.startswith(INGEST_PREFIX)
        }
    if table_name == "enrichment_run":
        return {*batches[-1:], *(set(batches) - set(warehouse.fetch_list.batches()))}
    if table_name == "lookup_ledger":
        return set(batches) - set(warehouse.api_usage_log.batches())
    return set()


def compact_raw(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the raw table, retire superseded files, and return statistics for each month."""
    raw_table = warehouse.raw_revenues
    sizes_before = raw_table.file_sizes()
    tidy(warehouse, ["raw_revenues"], file_bytes)
    if remaining_folders := raw_table.retire():
        logger.info(
            "%d superseded folders of earlier runs are left for retention",
            len(remaining_folders),
        )
    file_counts = [
        (m, len(sizes_before.get(m, [])), len(sizes))
        for m, sizes in raw_table.file_sizes().items()
    ]
    file_counts_df = warehouse.spark.createDataFrame(
        file_counts, "revenue_month string, files_before long, files_after long"
    )
    raw_df = raw_table.read()
    monthly_stats_df = raw_df.groupBy("revenue_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ingestion_timestamp").alias("load_count"),
        F.max("ingestion_timestamp").alias("last_loaded"),
    )
    duplicate_counts_df = count_duplicate_rows(
        raw_df, ["revenue_month"], schemas.RAW_REVENUES.names
    )
    distinct_count = (F.col("row_count") - F.zeroifnull("surplus")).alias(
        "distinct_rows"
    )
    return (
        monthly_stats_df.join(duplicate_counts_df, "revenue_month", "left")
        .select(
            "revenue_month", "row_count", distinct_count, "load_count", "last_loaded"
        )
        .join(file_counts_df, "revenue_month")
    )

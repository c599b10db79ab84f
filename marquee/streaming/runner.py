"""Shared `foreachBatch` runner for streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.jobs.upkeep import tidy
from marquee.sources.scratch import short_lived_scratch
from marquee.sources.warehouse import Warehouse

BATCHES_BETWEEN_UPKEEP = 50


def start(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    output_tables: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and an ID stable on retry.

    With a `trigger_interval` such as '5 minutes', the query runs until stopped. Otherwise it
    processes all available data and terminates. Maintenance runs periodically on `output_tables`
    to keep deltas and batch IDs from accumulating.
    """
    sc = warehouse.spark.sparkContext

    def on_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            process_batch(
                batch_df,
                f"{name}:{sc.getLocalProperty('sql.streaming.queryId')}:{epoch_id}",
            )
        if (epoch_id + 1) % BATCHES_BETWEEN_UPKEEP == 0:
            tidy(warehouse, output_tables)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.option(
            "checkpointLocation", warehouse.stream_checkpoint(name)
        )
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )

"""Streaming jobs that process responses from the metadata service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.jobs.enrichment import record_requests, upsert_documents
from marquee.operators.joins import semi_join_in_time_range, semi_join_skewed
from marquee.plans.enrichment import (
    classify_responses,
    aggregate_hourly_health,
    lookup_state,
    get_latest_found_responses,
    request_hour,
)
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse
from marquee.streaming.runner import start


def _key_by_title_and_movie(requests_df: DataFrame) -> DataFrame:
    """Explode each request into title-keyed and movie-keyed rows so one scan can match either."""
    join_keys = F.create_map(F.lit("title"), "clean_title", F.lit("movie"), "imdb_id")
    return requests_df.select("*", F.explode(join_keys).alias("kind", "subject"))


def keep_enrichment(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the document store and each title's lookup state.

    An out-of-order response can split a run of consecutive errors or predate one already applied.
    Both cases are resolved using the request ledger's history for the batch's titles and movies.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = materialize(batch_df.distinct())
        record_requests(deduped_df, warehouse)
        ledger_df = _key_by_title_and_movie(warehouse.lookup_ledger.read())
        history_df = materialize(
            semi_join_skewed(
                ledger_df, _key_by_title_and_movie(deduped_df), ["kind", "subject"]
            )
        )
        latest_df = get_latest_found_responses(history_df.filter("kind = 'movie'"))
        upsert_documents(
            semi_join_skewed(deduped_df, latest_df, ["request_id"]), warehouse
        )
        state_df = lookup_state(history_df.filter("kind = 'title'"))
        warehouse.lookup_state.upsert(state_df, ["clean_title"])

    output_tables = ["lookup_ledger", "movie_documents", "lookup_state"]
    return start(
        "enrichment",
        classify_responses(responses),
        process_batch,
        warehouse,
        output_tables,
        every,
    )


def keep_lookup_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each hour's request count, failure count and first quota response.

    Responses count no matter how late they arrive, so no watermark could evict state from Spark's
    state store. Instead, the hours affected by a batch are recomputed from the request ledger.
    """

    def with_hour_and_day(df: DataFrame) -> DataFrame:
        return df.select(
            "*", request_hour(), F.col("requested_at").cast("date").alias("day")
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = materialize(batch_df.distinct())
        record_requests(deduped_df, warehouse)
        ledger_df = with_hour_and_day(warehouse.lookup_ledger.read())
        affected_df = semi_join_in_time_range(
            ledger_df, with_hour_and_day(deduped_df), ["hour_start"], "day"
        )
        warehouse.lookup_health.upsert(
            aggregate_hourly_health(affected_df), ["hour_start"]
        )

    output_tables = ["lookup_ledger", "lookup_health"]
    return start(
        "lookup_health",
        classify_responses(responses).drop("body"),
        process_batch,
        warehouse,
        output_tables,
        every,
    )

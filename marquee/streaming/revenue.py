"""Streaming jobs that process revenue reports.

Jobs that maintain aggregates write them before the staging table. The previous staged rows remain
until that final write, so a retried batch finds the same values to retract.

A batch that is large relative to the table, such as a backlog, is bulk merged instead, and the
aggregates are then fully recomputed. A retry skips the committed merge and recomputes them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.dates import truncate_to_week, format_year_month, utc_now
from marquee.jobs.incremental import renew
from marquee.jobs.ingest import append_raw
from marquee.jobs.staging import try_bulk_merge, stage_and_compare_batch
from marquee.operators.joins import semi_join_skewed
from marquee.operators.keyed import diff_by_key, upsert_by_key, apply_diff
from marquee.plans.dimensions import distributor_totals, aggregate_release_totals
from marquee.plans.ingest import REPORT, without_loaded_keys, without_loaded_reports
from marquee.plans.staging import ROW_KEY, has_key, get_affected_values
from marquee.plans.weekly import movie_weeks
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse, with_load_timestamp
from marquee.streaming.runner import start

_RELEASE_MONTH = ["id", "revenue_month"]
_SUMMARY_KEY = ["distributor", *_RELEASE_MONTH]
_MOVIE_WEEK = ["imdb_id", "week_start"]


def ingest_continuously(
    feed_df: DataFrame,
    history_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated reports to the raw table, skipping keys in the static `history_df`."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = materialize(batch_df.distinct())
        candidates_df = materialize(without_loaded_keys(deduped_df, history_df))
        new_df = without_loaded_reports(
            candidates_df, warehouse.raw_revenues.around(candidates_df)
        )
        append_raw(warehouse, new_df, utc_now())

    valid_df = feed_df.filter(has_key()).select(REPORT)
    return start(
        "raw_ingest", valid_df, process_batch, warehouse, ["raw_revenues"], every
    )


def _changes(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the staged rows that are new or supersede the `old` row with the same key."""
    return stage_and_compare_batch(raw, warehouse, utc_now()).filter("wins")


def stage_batch(raw: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Upsert raw rows into the staging table, keeping the latest report for each key."""
    if not try_bulk_merge(raw, warehouse, utc_now(), batch_id):
        warehouse.stage_revenue.upsert(_changes(raw, warehouse), ROW_KEY)


def keep_staging(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the staging table, applying late-arriving rows and restatements."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        stage_batch(batch_df, warehouse, batch_id)

    return start("staging", raw, process_batch, warehouse, ["stage_revenue"], every)


def keep_distributor_totals(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the staging table and the distributor dimension.

    Min/max dates and distinct release counts cannot be retracted by subtraction when a row is
    restated. Each batch therefore recomputes the affected monthly release summaries, then rolls up
    the summaries of the affected distributors.
    """
    staging_table = warehouse.stage_revenue
    summary_table = warehouse.release_months
    totals_table = warehouse.dim_distributors

    def rebuild_aggregates() -> None:
        summaries_df = materialize(
            aggregate_release_totals(staging_table.read(), F.col("revenue_month"))
        )
        totals_table.replace(
            with_load_timestamp(distributor_totals(summaries_df), utc_now())
        )
        summary_table.replace(summaries_df)

    if staging_table.exists() and not summary_table.exists():
        rebuild_aggregates()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if try_bulk_merge(batch_df, warehouse, utc_now(), batch_id):
            rebuild_aggregates()
            return
        month = format_year_month(F.col("revenue_date"))
        changes_df = _changes(batch_df, warehouse).withColumn("revenue_month", month)
        affected_months = staging_table.partitions_of(changes_df)
        staged_df = semi_join_skewed(
            staging_table.read(affected_months), changes_df, _RELEASE_MONTH
        )
        new_df = aggregate_release_totals(
            upsert_by_key(staged_df, changes_df, ROW_KEY), F.col("revenue_month")
        )
        old_df = semi_join_skewed(
            summary_table.read(affected_months), changes_df, _RELEASE_MONTH
        )
        summary_diff_df = materialize(diff_by_key(old_df, new_df, _SUMMARY_KEY))

        affected_distributors_df = materialize(
            get_affected_values(changes_df, "distributor")
        )
        summaries_df = summary_table.read().join(
            affected_distributors_df, "distributor", "left_semi"
        )
        new_df = distributor_totals(
            apply_diff(summaries_df, summary_diff_df, _SUMMARY_KEY)
        )
        old_df = totals_table.read().join(
            affected_distributors_df, "distributor", "left_semi"
        )
        renew(totals_table, old_df, new_df, ["distributor"], utc_now())
        summary_table.amend(summary_diff_df, _SUMMARY_KEY)
        staging_table.upsert(changes_df, ROW_KEY)

    output_tables = ["stage_revenue", "release_months", "dim_distributors"]
    return start(
        "distributor_totals", raw, process_batch, warehouse, output_tables, every
    )


def maintain_movie_weeks(
    raw: DataFrame, movies_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the staging table and weekly revenue per movie.

    Only the (title, week) pairs affected by a batch are recomputed, including the previous title
    of a restated row.
    """
    staging_table = warehouse.stage_revenue
    weekly_table = warehouse.movie_weeks

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if try_bulk_merge(batch_df, warehouse, utc_now(), batch_id):
            weekly_table.replace(movie_weeks(staging_table.read(), movies_df))
            return
        changes_df = _changes(batch_df, warehouse)
        week_start = truncate_to_week(F.col("revenue_date"))
        affected_df = get_affected_values(changes_df, "clean_title", "revenue_date")
        weeks_df = affected_df.select("clean_title", week_start.alias("week_start"))
        weeks_df = materialize(weeks_df.distinct())
        week_bounds = F.explode(
            F.array("week_start", F.date_add("week_start", 6))
        ).alias("revenue_date")
        candidates_df = staging_table.around(weeks_df.select(week_bounds)).withColumn(
            "week_start", week_start
        )
        staged_df = candidates_df.join(weeks_df, weeks_df.columns, "left_semi").drop(
            "week_start", "revenue_month"
        )
        new_df = movie_weeks(upsert_by_key(staged_df, changes_df, ROW_KEY), movies_df)
        old_df = weekly_table.around(weeks_df).join(
            weeks_df.join(movies_df, "clean_title"), _MOVIE_WEEK, "left_semi"
        )
        weekly_table.amend(diff_by_key(old_df, new_df, _MOVIE_WEEK), _MOVIE_WEEK)
        staging_table.upsert(changes_df, ROW_KEY)

    return start(
        "movie_weeks",
        raw,
        process_batch,
        warehouse,
        ["stage_revenue", "movie_weeks"],
        every,
    )

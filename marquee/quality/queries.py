"""Entry points for running data quality checks and audits on a data folder or warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.enrichment import classify_responses, get_document_changes
from marquee.plans.models import Models
from marquee.quality import checks, freshness, raw_audit, reconciliation
from marquee.quality.checks import MART_CHECKS, Check
from marquee.schemas import MONEY_TOTAL
from marquee.session import run_concurrently
from marquee.sources.inputs import DEFAULT_RUN_TIME
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse

# Checks whose failures are fixed in the source data, and the keys that identify failing rows.
CORRECTABLE_CHECKS = (
    *(check for check in MART_CHECKS if check.rule == "positive_value"),
    Check("daily_fact", "revenue_key", "unique"),
)
_ROW_KEYS = {"daily_fact": "revenue_key", "weekly_fact": "weekly_revenue_key"}


def quality_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared column checks on the five marts and count the failures per check."""
    return checks.run_checks(MART_CHECKS, Models(spark, folder, reuse=True).marts())


def failing_fact_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """List fact rows that fail a positive-value or unique check, writing full rows to `target`."""
    facts = Models(spark, folder, reuse=True).marts(*_ROW_KEYS)
    warehouse = Warehouse(spark, target) if target else Warehouse.scratch(spark)

    def store_and_list_failures(check: Check) -> DataFrame:
        bad_value = (
            F.col(check.column) if check.rule == "positive_value" else F.lit(None)
        )
        return checks.store_failing_rows(check, facts, warehouse).select(
            F.lit(check.table).alias("table_name"),
            F.col(_ROW_KEYS[check.table]).alias("row_key"),
            "movie_key",
            F.lit(check.column).alias("column_name"),
            F.lit(check.rule).alias("check_name"),
            bad_value.cast(MONEY_TOTAL).alias("bad_value"),
        )

    tasks = [partial(store_and_list_failures, check) for check in CORRECTABLE_CHECKS]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the facts orphaned if landed API responses update only the movie dimension."""
    models = Models(spark, folder)
    changed_documents = materialize(
        get_document_changes(classify_responses(models.responses), models.documents)
    )
    retired_movies = materialize(
        reconciliation.find_retired_movies(models.movies, changed_documents)
    )
    affected_models = models.of_movies(retired_movies)
    return reconciliation.summarize_orphaned_facts(
        affected_models.daily_revenue, affected_models.weekly, retired_movies
    )


def source_freshness(
    spark: SparkSession,
    folder: str,
    last_check: datetime = DEFAULT_RUN_TIME.replace(hour=12),
) -> DataFrame:
    """Return the daily freshness history of the raw table."""
    return freshness.build_freshness_history(
        Models(spark, folder).raw, "ingestion_timestamp", last_check
    )


def raw_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """List the duplicate (release, date) keys in the raw table."""
    return raw_audit.find_duplicate_keys(Models(spark, folder).raw)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw string columns by load month."""
    return raw_audit.profile_columns(Models(spark, folder).raw)


def load_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute load delay statistics for each distributor."""
    return raw_audit.compute_load_delays(Models(spark, folder).raw)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile yearly row counts and revenue across raw, staging and both fact tables."""
    models = Models(spark, folder)
    if not models.is_stored:
        return reconciliation.derive_layer_totals(models.raw, models.movies)
    return reconciliation.compute_layer_totals(
        models.raw, models.staged, models.daily_revenue, models.weekly
    )


def box_office_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each movie's summed revenue with the total in its metadata."""
    models = Models(spark, folder)
    return reconciliation.reconcile_box_office(models.staged, models.movies)

"""Metadata enrichment: select titles to look up and process the metadata service's responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.documents import parse_json_object
from marquee.operators.columns import with_column_no_pushdown, align_to_schema
from marquee.operators.joins import join_skewed
from marquee.operators.keyed import latest
from marquee.operators.ordering import (
    SKEW_THRESHOLD,
    with_series_window,
    find_skewed_groups,
    with_global_window,
)
from marquee.plans.dimensions import parse_movie_fields
from marquee.sources.metadata_service import OK_STATUS, QUOTA_ERROR, QUOTA_STATUS
from marquee.sources.scratch import materialize

# Days to wait after a success or an error before looking up a title again.
REFRESH_DAYS = 7

RESPONSE_ORDER = ["requested_at", "request_id"]
ERROR_OUTCOMES = ["not_found", "failed"]
STATE_DATE_COLUMNS = ["last_fetched_date", "last_error_date"]
TRACKED_FIELDS = ["title", "imdb_rating", "imdb_votes", "box_office_total"]


def _is_found() -> Column:
    return F.col("outcome") == "found"


def _is_error() -> Column:
    return F.col("outcome").isin(ERROR_OUTCOMES)


def _request_day() -> Column:
    return F.col("requested_at").cast("date")


def title_list(staged_df: DataFrame, state_df: DataFrame | None = None) -> DataFrame:
    """List each clean title with its latest revenue date and, given `state_df`, its lookup dates."""
    titles_df = staged_df.groupBy("clean_title").agg(
        F.max("revenue_date").alias("max_date")
    )
    if state_df is not None:
        titles_df = titles_df.join(state_df, "clean_title", "left")
    return align_to_schema(titles_df, schemas.FETCH_LIST)


def _is_due(today: date, refresh_days: int) -> Column:
    last_attempt = F.greatest(*STATE_DATE_COLUMNS)
    return last_attempt.isNull() | (last_attempt < today - timedelta(days=refresh_days))


def get_due_titles(
    titles_df: DataFrame, today: date, refresh_days: int = REFRESH_DAYS
) -> DataFrame:
    """Return titles without a recent lookup, ranked by latest revenue date, descending."""
    due_df = titles_df.filter(_is_due(today, refresh_days)).select(
        "clean_title", "max_date"
    )
    return with_global_window(
        due_df, [F.desc("max_date"), F.asc_nulls_last("clean_title")]
    ).drop("group_size")


def filter_recent_responses(
    responses_df: DataFrame, today: date, refresh_days: int
) -> DataFrame:
    """Return the responses that are still within the refresh interval."""
    return responses_df.filter(_request_day() >= today - timedelta(days=refresh_days))


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's `outcome` (found, not_found, quota or failed) and, if found, `imdb_id`."""
    status = F.col("http_status")
    response = F.col("answer")
    outcome = (
        F.when(status == QUOTA_STATUS, "quota")
        .when(~status.eqNullSafe(OK_STATUS) | response.isNull(), "failed")
        .when(
            (response["Response"] == "True") & response["imdbID"].isNotNull(), "found"
        )
        .when(response["Response"] == "True", "failed")
        .when(response["Error"] == QUOTA_ERROR, "quota")
        .otherwise("not_found")
    )
    envelope = parse_json_object(F.col("body"), ["Response", "Error", "imdbID"])
    return (
        with_column_no_pushdown(responses_df, "answer", envelope)
        .withColumn("outcome", outcome)
        .withColumn("imdb_id", F.when(_is_found(), response["imdbID"]))
        .drop("answer")
    )


def get_request_outcomes(classified_df: DataFrame) -> DataFrame:
    """Deduplicate classified responses to one row per request, without the response body."""
    return classified_df.select(schemas.LOOKUP_OUTCOMES.names).distinct()


def get_latest_found_responses(classified_df: DataFrame) -> DataFrame:
    """Return the latest response classified as 'found' for each movie."""
    return latest(classified_df.filter(_is_found()), ["imdb_id"], RESPONSE_ORDER)


def get_document_changes(
    classified_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Return each movie's latest response as a document to upsert, unless the stored date is later.

    `change` is 'inserted' for a new document and 'replaced' for an existing one.
    """
    candidates_df = get_latest_found_responses(classified_df).select(
        "imdb_id", F.col("body").alias("payload"), _request_day().alias("last_updated")
    )
    stored_day = F.col("stored_day")
    stored_df = documents_df.select(
        "imdb_id", F.col("last_updated").alias("stored_day")
    )
    return (
        candidates_df.join(stored_df, "imdb_id", "left")
        .filter(stored_day.isNull() | (stored_day <= F.col("last_updated")))
        .withColumn(
            "change", F.when(stored_day.isNull(), "inserted").otherwise("replaced")
        )
        .drop("stored_day")
    )


def _state_date_aggregates() -> list[Column]:
    return [
        F.max(F.when(_is_found(), _request_day())).alias("last_fetched_date"),
        F.max(F.when(_is_error(), _request_day())).alias("last_error_date"),
    ]


def update_fetch_state(state_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Advance the lookup dates of the titles in `state_df` using classified responses."""
    latest_dates_df = classified_df.groupBy("clean_title").agg(
        F.struct(*_state_date_aggregates()).alias("seen")
    )
    return state_df.join(latest_dates_df, "clean_title", "left").select(
        "clean_title",
        *[F.greatest(name, f"seen.{name}").alias(name) for name in STATE_DATE_COLUMNS],
    )


def count_daily_usage(outcomes_df: DataFrame) -> DataFrame:
    """Count requests per day in `get_request_outcomes` output, excluding quota rejections."""
    return outcomes_df.groupBy(_request_day().alias("usage_date")).agg(
        F.count_if(F.col("outcome") != "quota").alias("request_count")
    )


def merge_usage_log(usage_log_df: DataFrame, new_usage_df: DataFrame) -> DataFrame:
    """Add new request counts to the usage log's daily totals."""
    combined_df = usage_log_df.unionByName(new_usage_df)
    return combined_df.groupBy("usage_date").agg(
        F.sum("request_count").alias("request_count")
    )


def assign_lookup_actions(
    titles_df: DataFrame,
    classified_df: DataFrame,
    today: date,
    refresh_days: int = REFRESH_DAYS,
) -> DataFrame:
    """Update the title list, treating each due title's latest classified response as today's.

    `action` is 'not_due', 'fetched', 'error' or 'waiting'. Only fetched titles keep the response's
    `imdb_id` and `body`.
    """
    latest_df = latest(
        classified_df.filter(F.col("clean_title").isNotNull()),
        ["clean_title"],
        RESPONSE_ORDER,
    )
    action = (
        F.when(~_is_due(today, refresh_days), "not_due")
        .when(_is_found(), "fetched")
        .when(_is_error(), "error")
        .otherwise("waiting")
    )
    is_fetched = F.col("action") == "fetched"
    is_error = F.col("action") == "error"
    return (
        titles_df.join(latest_df, "clean_title", "left")
        .withColumn("action", action)
        .withColumns(
            {
                "last_fetched_date": F.when(is_fetched, today).otherwise(
                    F.col("last_fetched_date")
                ),
                "last_error_date": F.when(is_error, today).otherwise(
                    F.col("last_error_date")
                ),
                "imdb_id": F.when(is_fetched, F.col("imdb_id")),
                "body": F.when(is_fetched, F.col("body")),
            }
        )
    )


def lookup_state(outcomes_df: DataFrame) -> DataFrame:
    """Summarize request outcomes per title: attempts, latest results and consecutive errors."""
    attempts_df = outcomes_df.filter(
        F.col("clean_title").isNotNull() & (F.col("outcome") != "quota")
    )
    sort_key = F.struct(*RESPONSE_ORDER)
    last_success_df = (
        attempts_df.filter(_is_found())
        .groupBy("clean_title")
        .agg(
            F.max(sort_key).alias("success"),
            F.max_by("imdb_id", sort_key).alias("found_id"),
        )
    )
    return (
        join_skewed(attempts_df, last_success_df, ["clean_title"], "left")
        .groupBy("clean_title", "found_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("outcome", sort_key).alias("last_outcome"),
            *_state_date_aggregates(),
            F.count_if(F.isnull("success") | (sort_key > F.col("success"))).alias(
                "error_streak"
            ),
        )
        .withColumnRenamed("found_id", "imdb_id")
        .select(schemas.LOOKUP_STATE.names)
    )


def request_hour() -> Column:
    """Return the request timestamp truncated to the hour."""
    hours = F.make_dt_interval(F.lit(0), F.hour("requested_at"))
    return (_request_day().cast("timestamp_ntz") + hours).alias("hour_start")


def aggregate_hourly_health(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate request outcomes by hour: counts, failure rate and first quota rejection time."""
    outcome = F.col("outcome")
    return outcomes_df.groupBy(request_hour()).agg(
        F.count("*").alias("requests"),
        *[
            F.count_if(outcome == name).alias(name)
            for name in ("found", *ERROR_OUTCOMES, "quota")
        ],
        (F.count_if(outcome == "failed") / F.count("*")).alias("failure_rate"),
        F.min(F.when(outcome == "quota", F.col("requested_at"))).alias(
            "first_quota_at"
        ),
    )


def build_movie_history(
    documents_df: DataFrame,
    classified_df: DataFrame,
    crowded_above: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Build the SCD Type 2 history of each movie's title, rating, votes and box office.

    Stored documents and 'found' responses are treated as snapshots. Each snapshot that differs from
    the previous one starts a new version.
    """
    stored_df = documents_df.select(
        "imdb_id",
        F.col("last_updated").cast("timestamp_ntz").alias("valid_from"),
        "payload",
    )
    found_df = classified_df.filter(_is_found()).select(
        "imdb_id",
        F.col("requested_at").alias("valid_from"),
        F.col("body").alias("payload"),
        "request_id",
    )
    parsed_df = parse_movie_fields(
        stored_df.unionByName(found_df, allowMissingColumns=True)
    ).select(
        "imdb_id", "valid_from", "request_id", F.struct(*TRACKED_FIELDS).alias("values")
    )
    snapshots_df = materialize(
        latest(parsed_df, ["imdb_id", "valid_from"], ["request_id"])
    )
    skewed_keys_df = find_skewed_groups(snapshots_df, ["imdb_id"], crowded_above)
    changes_df = (
        with_series_window(
            snapshots_df, ["imdb_id"], ["valid_from"], "values", skewed_keys_df
        )
        .filter(~F.col("values").eqNullSafe(F.col("previous")))
        .select("imdb_id", "valid_from", "values")
    )
    return with_series_window(
        changes_df, ["imdb_id"], ["valid_from"], "valid_from", skewed_keys_df
    ).select(
        "imdb_id",
        F.col("position").cast("int").alias("version"),
        "values.*",
        "valid_from",
        F.col("next").alias("valid_to"),
    )
